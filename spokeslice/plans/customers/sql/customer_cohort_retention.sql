WITH activity AS (
    SELECT *, min(date_trunc('month', order_ts)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
    FROM pizza_lines WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(total_price), 0) AS revenue
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
