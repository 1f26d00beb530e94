SELECT month_start, category,
       sum(total_price) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       revenue::DOUBLE / nullif(orders, 0) AS avg_order_value, units / nullif(orders, 0) AS avg_units_per_order
FROM (SELECT DISTINCT date_trunc('month', order_ts)::DATE AS month_start FROM pizza_lines)
JOIN pizza_lines ON order_ts >= month_start - INTERVAL 11 MONTH AND order_ts < month_start + INTERVAL 1 MONTH
GROUP BY month_start, category
