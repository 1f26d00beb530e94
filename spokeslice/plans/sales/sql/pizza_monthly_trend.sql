WITH monthly AS (
    SELECT store_id, date_trunc('month', order_ts)::DATE AS month_start, coalesce(sum(total_price), 0) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM pizza_lines WHERE order_ts IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.revenue::DOUBLE / a.revenue::DOUBLE AS vs_last_month,
       m.revenue::DOUBLE / b.revenue::DOUBLE AS vs_last_year,
       sum(m.revenue) OVER (PARTITION BY m.store_id, year(m.month_start) ORDER BY m.month_start) AS year_to_date,
       rank() OVER (PARTITION BY m.store_id, year(m.month_start) ORDER BY m.orders DESC)::INT AS place_in_year
FROM monthly m
LEFT JOIN monthly a ON a.store_id = m.store_id AND a.month_start = m.month_start - INTERVAL 1 MONTH AND a.revenue > 0
LEFT JOIN monthly b ON b.store_id = m.store_id AND b.month_start = m.month_start - INTERVAL 1 YEAR AND b.revenue > 0
