WITH purchases AS (
    SELECT DISTINCT customer_id, item_name, order_ts::DATE AS bought_on FROM pizza_lines
    WHERE customer_id IS NOT NULL AND item_name IS NOT NULL AND order_ts IS NOT NULL AND quantity > 0
), trials AS (
    SELECT customer_id, item_name, min(bought_on) AS tried_on,
           min(bought_on) + 90 <= (SELECT max(bought_on) FROM purchases) AS is_observed
    FROM purchases GROUP BY customer_id, item_name
), followed AS (
    SELECT t.item_name, is_observed, count(bought_on) > 0 AS came_back, bool_or(p.item_name = t.item_name) AS again
    FROM trials t LEFT JOIN purchases p ON p.customer_id = t.customer_id AND bought_on BETWEEN tried_on + 1 AND tried_on + 90
    GROUP BY t.customer_id, t.item_name, is_observed
)
SELECT item_name, count(*) AS buyers, count(*) / (SELECT count(DISTINCT customer_id) FROM purchases) AS reach,
       count(*) FILTER (is_observed) AS observed, count(*) FILTER (is_observed AND came_back) AS returned,
       count(*) FILTER (is_observed AND again) AS repeated, repeated / nullif(returned, 0) AS repeat_rate
FROM followed
GROUP BY item_name
