WITH totals AS (
    SELECT customer_id, max(order_ts)::DATE AS last_order_date, count(DISTINCT order_id) AS orders,
           coalesce(sum(total_price), 0) AS spend
    FROM pizza_lines WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM totals
