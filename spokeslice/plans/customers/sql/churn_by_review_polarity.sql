WITH history AS (
    SELECT customer_id, (DATE '2024-01-01' - max(order_ts)::DATE)::INT AS recency_days,
           (DATE '2024-01-01' - min(order_ts)::DATE)::INT AS tenure_days, count(DISTINCT order_id) AS orders,
           coalesce(sum(total_price), 0) AS spend,
           NOT EXISTS (SELECT 1 FROM pizza_lines later WHERE later.customer_id = l.customer_id
               AND year(order_ts) = 2024)
               AS churned
    FROM pizza_lines l WHERE customer_id IS NOT NULL AND year(order_ts) < 2024 GROUP BY customer_id
), reviews_once AS (
    SELECT DISTINCT * FROM diner_reviews
), words AS (
    SELECT * FROM (SELECT review_id, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS term FROM reviews_once)
    LEFT JOIN review_terms USING (term)
), scored AS (
    SELECT *, CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS polarity
    FROM (SELECT reviews_once.* EXCLUDE (body), count(term) AS tokens, count(weight) AS matched_tokens,
                 coalesce(sum(weight), 0)::BIGINT AS score
          FROM reviews_once LEFT JOIN words USING (review_id) GROUP BY ALL)
), last_reviews AS (
    SELECT customer_id, first(polarity ORDER BY posted_at DESC, review_id DESC) AS last_polarity
    FROM scored WHERE year(posted_at) < 2024 GROUP BY customer_id
)
SELECT coalesce(last_polarity, 'none') AS polarity, count(*) AS customers, count(*) FILTER (churned) AS churned,
       avg(churned::INT) AS churn_rate
FROM history LEFT JOIN last_reviews USING (customer_id)
GROUP BY 1
