SELECT sum(quantity) / nullif(count(DISTINCT order_id), 0) AS avg_units_per_order FROM pizza_lines
