WITH dates AS (
    SELECT DISTINCT customer_id, order_ts::DATE AS last_order_date
    FROM pizza_lines WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
), steps AS (
    SELECT *, lead(last_order_date) OVER (PARTITION BY customer_id ORDER BY last_order_date) AS returned_on FROM dates
)
SELECT *, (coalesce(returned_on, (SELECT max(last_order_date) FROM dates)) - last_order_date)::INT AS silent_days
FROM steps
WHERE silent_days > 90
