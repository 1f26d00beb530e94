SELECT * FROM pizza_lines WHERE year(order_ts) = 2024
