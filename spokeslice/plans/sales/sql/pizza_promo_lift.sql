WITH promos AS (
    SELECT * FROM pizza_promos WHERE ends_on >= starts_on
), during AS (
    SELECT promo_id, p.store_id, (ends_on - starts_on + 1)::INT AS promo_days, count(DISTINCT order_id) AS promo_orders,
           coalesce(sum(total_price), 0) AS promo_revenue
    FROM promos p LEFT JOIN pizza_lines l ON l.store_id = p.store_id AND order_ts::DATE BETWEEN starts_on AND ends_on
    GROUP BY ALL
), ordinary_days AS (
    SELECT * FROM (SELECT promo_id, store_id, starts_on - unnest(range(1, 29))::INT AS "day" FROM promos) d
    WHERE NOT EXISTS (SELECT 1 FROM promos p WHERE p.store_id = d.store_id AND d."day" BETWEEN starts_on AND ends_on)
), baseline AS (
    SELECT promo_id, count(DISTINCT "day")::INT AS day_count, count(DISTINCT order_id) AS order_count
    FROM ordinary_days d LEFT JOIN pizza_lines l ON l.store_id = d.store_id AND order_ts::DATE = "day"
    GROUP BY ALL
)
SELECT during.*, coalesce(day_count, 0) AS baseline_days, coalesce(order_count, 0) AS baseline_orders,
       (promo_orders / promo_days) / (nullif(order_count, 0) / day_count) AS lift
FROM during LEFT JOIN baseline USING (promo_id)
