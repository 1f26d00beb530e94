SELECT 1 AS place, item_name, sum(total_price) AS revenue
FROM pizza_lines
WHERE item_name IS NOT NULL
GROUP BY item_name
HAVING sum(total_price) IS NOT NULL
ORDER BY 3, item_name
LIMIT 1
