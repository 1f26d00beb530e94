WITH stripped AS (
    SELECT export_row_id, store_id, nullif(trim(COLUMNS(* EXCLUDE (export_row_id, store_id)), ' '), '')
    FROM pizza_export
), tills AS (
    SELECT 'till' AS source, export_row_id AS line_id, store_id, try_cast(order_id AS BIGINT) AS order_id,
           try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') AS order_ts, item_name, category, item_size,
           try_cast(quantity AS BIGINT) AS quantity, try_cast(total_price AS DECIMAL(18, 2)) AS total_price
    FROM stripped
    WHERE regexp_full_match(order_id, '[0-9]{1,18}') AND regexp_full_match(quantity, '[0-9]{1,9}')
      AND regexp_full_match(total_price, '[0-9]{1,16}(\.[0-9]{1,2})?')
      AND regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), lines AS (
    SELECT 'database' AS source, * FROM pizza_lines
    UNION ALL BY NAME
    SELECT * FROM tills WHERE year(order_ts) > 0 AND quantity > 0
), items AS (
    SELECT lower(trim(item_name, ' ')) AS folded, arg_max(item_name, price_id) AS spelling,
           arg_max(category, price_id) AS listed_category
    FROM pizza_menu GROUP BY ALL
), sizes AS (
    SELECT lower(trim(item_size, ' ')) AS folded, arg_max(item_size, price_id) AS spelling FROM pizza_menu GROUP BY ALL
)
SELECT lines.* REPLACE (coalesce(items.spelling, item_name) AS item_name,
                        coalesce(listed_category, category) AS category,
                        coalesce(sizes.spelling, item_size) AS item_size),
       items.spelling IS NOT NULL AS on_menu
FROM lines
LEFT JOIN items ON items.folded = lower(trim(item_name, ' '))
LEFT JOIN sizes ON sizes.folded = lower(trim(item_size, ' '))
