WITH history AS (
    SELECT customer_id, (DATE '2024-01-01' - max(order_ts)::DATE)::INT AS recency_days,
           (DATE '2024-01-01' - min(order_ts)::DATE)::INT AS tenure_days, count(DISTINCT order_id) AS orders,
           coalesce(sum(total_price), 0) AS spend,
           NOT EXISTS (SELECT 1 FROM pizza_lines later WHERE later.customer_id = l.customer_id
               AND year(order_ts) = 2024)
               AS churned
    FROM pizza_lines l WHERE customer_id IS NOT NULL AND year(order_ts) < 2024 GROUP BY customer_id
)
SELECT history.* EXCLUDE (churned), signup_channel, distance_km, opted_in, churned
FROM history LEFT JOIN diners USING (customer_id)
