SELECT isodow(order_ts)::INT AS weekday, dayname(order_ts) AS weekday_name, count(DISTINCT order_id) AS orders
FROM pizza_lines
WHERE order_ts IS NOT NULL
GROUP BY ALL
