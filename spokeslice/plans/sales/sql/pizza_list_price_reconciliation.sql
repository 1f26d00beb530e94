WITH priced AS (
    SELECT l.*, quantity * unit_price::DECIMAL(38, 2) AS list_value
    FROM pizza_lines l
    LEFT JOIN pizza_menu m ON m.item_name = l.item_name AND m.item_size = l.item_size AND valid_from <= order_ts::DATE
    WHERE order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY valid_from DESC, price_id DESC) = 1
)
SELECT store_id, date_trunc('month', order_ts)::DATE AS month_start, count(*) AS lines,
       count(*) - count(list_value) AS unlisted_lines, count(*) - count(total_price) AS unpriced_lines,
       coalesce(sum(total_price), 0) AS recorded_revenue,
       coalesce(sum(list_value) FILTER (total_price IS NULL), 0) AS assumed_revenue,
       coalesce(sum(list_value - total_price), 0) AS discount_given
FROM priced
GROUP BY ALL
