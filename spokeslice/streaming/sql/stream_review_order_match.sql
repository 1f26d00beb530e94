WITH reviews AS (
    SELECT DISTINCT review_id, customer_id, posted_at FROM diner_reviews
), purchases AS (
    SELECT customer_id, order_ts, arg_max(order_id, line_id) AS order_id
    FROM pizza_lines WHERE quantity > 0 AND order_ts IS NOT NULL
    GROUP BY ALL
), matches AS (
    SELECT review_id, order_id, order_ts
    FROM reviews r ASOF JOIN purchases p ON p.customer_id = r.customer_id AND posted_at >= order_ts
    WHERE order_ts >= posted_at - INTERVAL 720 HOUR
)
SELECT review_id, order_ts IS NOT NULL AS verified, order_id, order_ts
FROM reviews LEFT JOIN matches USING (review_id)
