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
), cells AS (
    SELECT range::INT AS stars, unnest(['positive', 'neutral', 'negative']) AS polarity FROM range(1, 6)
)
SELECT stars, polarity, count(review_id) AS reviews,
       count(review_id) / nullif(sum(count(review_id)) OVER (PARTITION BY stars), 0) AS share, avg(score) AS mean_score
FROM cells LEFT JOIN scored USING (stars, polarity)
GROUP BY stars, polarity
