WITH spans AS (
    SELECT customer_id, min(order_ts)::DATE AS first_date, max(order_ts)::DATE AS last_date,
           max(max(order_ts)) OVER ()::DATE AS end_date
    FROM pizza_lines WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY customer_id
), lives AS (
    SELECT signup_channel, end_date - last_date > 180 AS is_lost,
           (CASE WHEN is_lost THEN last_date ELSE end_date END - first_date)::INT AS duration_days
    FROM spans LEFT JOIN diners USING (customer_id)
), losses AS (
    SELECT signup_channel, duration_days,
           (SELECT count(*) FROM lives other
            WHERE other.signup_channel IS NOT DISTINCT FROM lives.signup_channel
              AND other.duration_days >= lives.duration_days) AS at_risk,
           count(*) AS lost
    FROM lives WHERE is_lost GROUP BY signup_channel, duration_days
)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY signup_channel ORDER BY duration_days) AS survival FROM losses
