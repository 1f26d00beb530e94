WITH reviews_once AS (
    SELECT DISTINCT * FROM diner_reviews
), words AS (
    SELECT * FROM (SELECT review_id, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS term FROM reviews_once)
    LEFT JOIN review_terms USING (term)
), scored AS (
    SELECT *, CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS polarity
    FROM (SELECT reviews_once.* EXCLUDE (body), count(term) AS tokens, count(weight) AS matched_tokens,
                 coalesce(sum(weight), 0)::BIGINT AS score
          FROM reviews_once LEFT JOIN words USING (review_id) GROUP BY ALL)
), counts AS (
    SELECT polarity, term AS token, count(DISTINCT review_id) AS reviews
    FROM words JOIN scored USING (review_id) WHERE is_stop IS NOT TRUE GROUP BY ALL
)
SELECT polarity, row_number() OVER (PARTITION BY polarity ORDER BY reviews DESC, token)::INT AS place, token, reviews,
       reviews / (SELECT count(*) FROM scored WHERE scored.polarity = counts.polarity) AS share
FROM counts
QUALIFY place <= 10
