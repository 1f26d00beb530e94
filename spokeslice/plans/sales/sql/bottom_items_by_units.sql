SELECT 1 AS place, item_name, sum(quantity)::BIGINT AS units
FROM pizza_lines
WHERE item_name IS NOT NULL
GROUP BY item_name
HAVING sum(quantity)::BIGINT IS NOT NULL
ORDER BY 3, item_name
LIMIT 1
