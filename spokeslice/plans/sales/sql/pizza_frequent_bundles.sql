WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, item_name FROM pizza_lines WHERE item_name IS NOT NULL AND quantity > 0
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM baskets
), contained (order_id, items) AS (
    SELECT order_id, [item_name] FROM baskets
    UNION ALL
    SELECT order_id, list_append(items, item_name)
    FROM contained JOIN baskets USING (order_id)
    WHERE item_name > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_name) >= (SELECT greatest(5, n / 500) FROM total)
)
SELECT array_to_string(items, ' | ') AS bundle, len(items)::INT AS item_count, count(*) AS orders,
       count(*) / (SELECT n FROM total) AS support
FROM contained
WHERE len(items) >= 2
GROUP BY items
