SELECT *, date_trunc('month', order_ts)::DATE AS month_start FROM pizza_lines WHERE year(order_ts) = 2024
