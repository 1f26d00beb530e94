SELECT 1 AS place, item_name, count(DISTINCT order_id) AS orders
FROM pizza_lines
WHERE item_name IS NOT NULL
GROUP BY item_name
HAVING count(DISTINCT order_id) IS NOT NULL
ORDER BY 3, item_name
LIMIT 1
