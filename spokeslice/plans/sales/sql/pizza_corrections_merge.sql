WITH deciding AS (
    SELECT * FROM pizza_corrections WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM pizza_lines ANTI JOIN deciding USING (line_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, op), change_id FROM deciding WHERE op = 'upsert'
)
SELECT * FROM corrected
