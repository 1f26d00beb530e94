WITH lines AS (
    SELECT * FROM pizza_lines JOIN diners USING (customer_id) WHERE opted_in AND year(order_ts) < 2025
), habits AS (
    SELECT customer_id, coalesce(sum(total_price), 0) AS spend,
           (DATE '2025-01-01' - max(order_ts)::DATE)::INT AS silent_days,
           (max(order_ts)::DATE - min(order_ts)::DATE) / nullif(count(DISTINCT order_ts::DATE) - 1, 0) AS usual_gap_days
    FROM lines GROUP BY customer_id HAVING count(DISTINCT order_ts::DATE) >= 3
), stores AS (
    SELECT customer_id, first(store_id ORDER BY n DESC, store_id) AS store_id
    FROM (SELECT customer_id, store_id, count(*) AS n FROM lines GROUP BY ALL) GROUP BY customer_id
), favourites AS (
    SELECT customer_id, first(item_name ORDER BY n DESC, item_name) AS favourite_item
    FROM (SELECT customer_id, item_name, count(*) AS n FROM lines WHERE item_name IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id
)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY spend DESC, customer_id)::INT AS place, habits.*,
       favourite_item
FROM habits JOIN stores USING (customer_id) LEFT JOIN favourites USING (customer_id)
WHERE silent_days > 2 * usual_gap_days
QUALIFY place <= 20
