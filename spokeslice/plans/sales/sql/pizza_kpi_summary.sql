SELECT sum(total_price) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       revenue::DOUBLE / nullif(orders, 0) AS avg_order_value, units / nullif(orders, 0) AS avg_units_per_order
FROM pizza_lines
