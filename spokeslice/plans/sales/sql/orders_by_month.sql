SELECT month(order_ts)::INT AS "month", monthname(order_ts) AS month_name, count(DISTINCT order_id) AS orders
FROM pizza_lines
WHERE order_ts IS NOT NULL
GROUP BY ALL
