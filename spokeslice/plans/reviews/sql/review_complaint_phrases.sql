WITH rated AS (
    SELECT DISTINCT * FROM diner_reviews WHERE stars IN (1, 2, 4, 5)
), sentences AS (
    SELECT review_id, stars, regexp_extract_all(unnest(string_split_regex(lower(body), '[.!?\n]')), '\p{L}+') AS words
    FROM rated
), counts AS (
    SELECT words[i] || ' ' || words[i + 1] AS phrase, count(DISTINCT review_id) FILTER (stars <= 2) AS low_reviews,
           count(DISTINCT review_id) FILTER (stars >= 4) AS high_reviews
    FROM (SELECT *, unnest(range(1, len(words))) AS i FROM sentences) GROUP BY 1
)
SELECT row_number() OVER (ORDER BY (low_reviews + 1) / (high_reviews + 1) DESC, phrase)::INT AS place, *,
       (low_reviews + 1) / (high_reviews + 1)
           * (SELECT (count(*) FILTER (stars >= 4) + 2) / (count(*) FILTER (stars <= 2) + 2) FROM rated) AS ratio
FROM counts
WHERE low_reviews >= 3
QUALIFY place <= 50
