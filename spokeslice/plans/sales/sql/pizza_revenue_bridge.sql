WITH articles AS (
    SELECT store_id,
           (100 * sum(total_price) FILTER (year(order_ts) = 2023))::HUGEINT AS r0,
           (100 * sum(total_price) FILTER (year(order_ts) = 2024))::HUGEINT AS r1,
           sum(quantity) FILTER (year(order_ts) = 2023) AS u0, sum(quantity) FILTER (year(order_ts) = 2024) AS u1,
           u0 IS NOT NULL AND u1 IS NOT NULL AS common
    FROM pizza_lines WHERE year(order_ts) IN (2023, 2024) AND quantity > 0 AND total_price IS NOT NULL
    GROUP BY store_id, item_name, item_size
), stores AS (
    SELECT store_id, coalesce(sum(r0), 0) AS all_before, coalesce(sum(r1), 0) AS all_after,
           coalesce(sum(r0) FILTER (common), 0) AS earlier, coalesce(sum(r1) FILTER (common), 0) AS later,
           sum(u0) FILTER (common) AS units_before, sum(u1) FILTER (common) AS units_after,
           coalesce(sign(earlier) * ((2 * abs(earlier) * units_after + units_before) // (2 * units_before)), 0) AS v,
           coalesce(sum(sign(r0) * ((2 * abs(r0) * u1 + u0) // (2 * u0))), 0) AS m
    FROM articles GROUP BY store_id
)
SELECT store_id, all_before * 0.01 AS revenue_before, all_after * 0.01 AS revenue_after,
       (v - earlier) * 0.01 AS volume_effect, (m - v) * 0.01 AS mix_effect, (later - m) * 0.01 AS price_effect,
       (all_after - later - all_before + earlier) * 0.01 AS range_effect
FROM stores
