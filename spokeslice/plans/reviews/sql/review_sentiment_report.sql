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
), opinions AS (
    SELECT item_name, term, weight, count(DISTINCT review_id) AS n FROM words JOIN scored USING (review_id) GROUP BY ALL
)
SELECT item_name, count(*) AS reviews, count(*) FILTER (score > 0) AS positive, count(*) FILTER (score = 0) AS neutral,
       count(*) FILTER (score < 0) AS negative, avg(score) AS mean_score,
       (SELECT first(term ORDER BY n DESC, term) FROM opinions o
        WHERE o.item_name IS NOT DISTINCT FROM scored.item_name AND weight > 0) AS top_praise,
       (SELECT first(term ORDER BY n DESC, term) FROM opinions o
        WHERE o.item_name IS NOT DISTINCT FROM scored.item_name AND weight < 0) AS top_complaint
FROM scored
GROUP BY item_name
