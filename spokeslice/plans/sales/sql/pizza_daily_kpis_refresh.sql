WITH deciding AS (
    SELECT * FROM pizza_corrections WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM pizza_lines ANTI JOIN deciding USING (line_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, op), change_id FROM deciding WHERE op = 'upsert'
)
SELECT store_id, order_ts::DATE AS order_date,
       sum(total_price) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       revenue::DOUBLE / nullif(orders, 0) AS avg_order_value, units / nullif(orders, 0) AS avg_units_per_order
FROM corrected
WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY 1, 2
