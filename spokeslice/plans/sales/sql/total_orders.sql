SELECT count(DISTINCT order_id) AS orders FROM pizza_lines
