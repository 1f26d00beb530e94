SELECT sum(total_price)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS avg_order_value FROM pizza_lines
