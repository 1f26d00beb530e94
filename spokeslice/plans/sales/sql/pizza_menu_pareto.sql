WITH sold AS (
    SELECT item_name, sum(total_price) AS takings, true AS has_lines
    FROM pizza_lines WHERE year(order_ts) = 2024 AND item_name IS NOT NULL GROUP BY item_name
), items AS (
    SELECT item_name, listed IS NOT NULL AS on_menu, has_lines, coalesce(takings, 0) AS revenue
    FROM sold FULL JOIN (SELECT DISTINCT item_name, true AS listed FROM pizza_menu) USING (item_name)
), placed AS (
    SELECT *, row_number() OVER by_revenue::INT AS place, sum(revenue) OVER by_revenue AS so_far,
           sum(revenue) OVER () AS total
    FROM items WINDOW by_revenue AS (ORDER BY revenue DESC, item_name)
)
SELECT item_name, on_menu, revenue, place,
       CASE WHEN total > 0 THEN so_far::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN has_lines IS NULL THEN 'unsold' WHEN (so_far - revenue) * 5 < total * 4 THEN 'A'
            WHEN (so_far - revenue) * 20 < total * 19 THEN 'B' ELSE 'C'
       END AS tier
FROM placed
