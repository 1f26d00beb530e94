WITH reviews_once AS (
    SELECT DISTINCT * FROM diner_reviews WHERE store_id IS NOT NULL AND posted_at IS NOT NULL
), words AS (
    SELECT * FROM (SELECT review_id, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS term FROM reviews_once)
    LEFT JOIN review_terms USING (term)
), scored AS (
    SELECT *, CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS polarity
    FROM (SELECT reviews_once.* EXCLUDE (body), count(term) AS tokens, count(weight) AS matched_tokens,
                 coalesce(sum(weight), 0)::BIGINT AS score
          FROM reviews_once LEFT JOIN words USING (review_id) GROUP BY ALL)
)
SELECT store_id, date_trunc('week', posted_at)::DATE AS week_start, count(*) AS reviews,
       count(*) FILTER (score < 0) AS negative, avg(score) AS mean_score,
       negative >= 2 AND negative > reviews / 2 AS alert
FROM scored
GROUP BY 1, 2
