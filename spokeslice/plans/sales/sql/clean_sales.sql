WITH typed AS (
    SELECT export_row_id, store_id,
           CASE WHEN regexp_full_match(trim(order_id, ' '), '[0-9]{1,18}') THEN TRY_CAST(order_id AS BIGINT)
           END AS order_id,
           CASE WHEN strftime(TRY_CAST(order_ts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = trim(order_ts, ' ')
                     AND year(TRY_CAST(order_ts AS TIMESTAMP)) BETWEEN 1 AND 9999
                THEN TRY_CAST(order_ts AS TIMESTAMP)
           END AS order_ts,
           nullif(trim(item_name, ' '), '') AS item_name,
           nullif(trim(category, ' '), '') AS category,
           nullif(trim(item_size, ' '), '') AS item_size,
           CASE WHEN regexp_full_match(trim(quantity, ' '), '[0-9]{1,9}') THEN nullif(TRY_CAST(quantity AS BIGINT), 0)
           END AS quantity,
           CASE WHEN regexp_full_match(trim(total_price, ' '), '[0-9]{1,16}(\.[0-9]{1,2})?')
                THEN TRY_CAST(total_price AS DECIMAL(18, 2))
           END AS total_price
    FROM pizza_export
), judged AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'bad_order_id' WHEN order_ts IS NULL THEN 'bad_timestamp'
                   WHEN quantity IS NULL THEN 'bad_quantity' WHEN total_price IS NULL THEN 'bad_price'
              END AS reject_reason
    FROM typed
)
SELECT * FROM judged
