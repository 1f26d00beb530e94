WITH loads AS (
    SELECT *, sum(quantity) OVER (PARTITION BY store_id ORDER BY epoch_us(order_ts)
                                  RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)::BIGINT AS last_hour
    FROM pizza_lines WHERE order_ts IS NOT NULL AND quantity > 0
)
SELECT store_id, date_trunc('month', order_ts)::DATE AS month_start, sum(quantity)::BIGINT AS units,
       max(last_hour) AS peak_units, first(order_ts ORDER BY last_hour DESC, order_ts) AS peak_at
FROM loads
GROUP BY ALL
