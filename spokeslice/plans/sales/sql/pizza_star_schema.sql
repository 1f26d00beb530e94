WITH prices AS (
    SELECT item_name, item_size, valid_from, arg_max(category, price_id) AS menu_category,
           arg_max(unit_price, price_id) AS list_price,
           lead(valid_from) OVER (PARTITION BY item_name, item_size ORDER BY valid_from) - 1 AS valid_until
    FROM pizza_menu GROUP BY item_name, item_size, valid_from
), priced AS (
    SELECT l.*, menu_category, list_price, valid_from, valid_until
    FROM pizza_lines l LEFT JOIN prices p ON l.item_name = p.item_name AND l.item_size = p.item_size
        AND order_ts::DATE BETWEEN valid_from AND coalesce(valid_until, 'infinity')
), members AS (
    SELECT *, row_number() OVER (ORDER BY item_name NULLS FIRST, item_size NULLS FIRST, valid_from NULLS FIRST) - 1 AS article_key
    FROM (SELECT item_name, item_size, valid_from FROM prices UNION SELECT item_name, item_size, valid_from FROM priced)
)
SELECT line_id, order_id, store_id, customer_id, order_ts::DATE AS order_date, dayname(order_ts) AS weekday_name,
       monthname(order_ts) AS month_name, article_key, l.item_name, l.item_size, menu_category, list_price,
       l.valid_from, valid_until, quantity, total_price
FROM priced l JOIN members m ON l.item_name IS NOT DISTINCT FROM m.item_name
    AND l.item_size IS NOT DISTINCT FROM m.item_size AND l.valid_from IS NOT DISTINCT FROM m.valid_from
