WITH monthly AS (
    SELECT store_id, date_trunc('month', order_ts)::DATE AS month_start, item_name,
           coalesce(sum(total_price), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM pizza_lines WHERE order_ts IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, month_start ORDER BY revenue DESC, item_name)::INT AS place
    FROM monthly
)
SELECT a.store_id, a.month_start, a.place, a.item_name, a.revenue, a.units, b.place AS previous_place
FROM placed a
LEFT JOIN placed b
       ON b.store_id = a.store_id AND b.item_name = a.item_name AND b.month_start = a.month_start - INTERVAL 1 MONTH
WHERE a.place <= 3
