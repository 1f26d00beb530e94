WITH history AS (
    SELECT customer_id, (DATE '2024-01-01' - max(order_ts)::DATE)::INT AS recency_days,
           (DATE '2024-01-01' - min(order_ts)::DATE)::INT AS tenure_days, count(DISTINCT order_id) AS orders,
           coalesce(sum(total_price), 0) AS spend,
           NOT EXISTS (SELECT 1 FROM pizza_lines later WHERE later.customer_id = l.customer_id
               AND year(order_ts) = 2024)
               AS churned
    FROM pizza_lines l WHERE customer_id IS NOT NULL AND year(order_ts) < 2024 GROUP BY customer_id
), cells AS (
    SELECT churned, unnest(['recency_days', 'tenure_days', 'orders', 'spend', 'distance_km', 'opted_in']) AS name,
           unnest([recency_days, tenure_days, orders, spend::DOUBLE, distance_km, opted_in::INT]) AS x
    FROM history LEFT JOIN diners USING (customer_id)
), factors AS (
    SELECT feature, count(x) AS customers, avg(x) FILTER (churned) AS mean_churned,
           avg(x) FILTER (NOT churned) AS mean_retained,
           covar_pop(x, churned::INT) / nullif(stddev_pop(x) * stddev_pop(churned::INT), 0) AS correlation
    FROM (SELECT unnest(['recency_days', 'tenure_days', 'orders', 'spend', 'distance_km', 'opted_in']) AS feature)
    LEFT JOIN cells ON name = feature AND isfinite(x)
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS place FROM factors
