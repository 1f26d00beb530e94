SELECT sum(total_price) AS revenue FROM pizza_lines
