WITH rated AS (
    SELECT DISTINCT review_id, stars, body FROM diner_reviews WHERE stars BETWEEN 1 AND 5
), words AS (
    SELECT term, count(*) AS reviews, avg(stars) AS mean_stars
    FROM (SELECT stars, unnest(list_distinct(regexp_extract_all(lower(body), '\p{L}+'))) AS term FROM rated)
    GROUP BY ALL
), gaps AS (
    SELECT *, mean_stars - (SELECT avg(stars) FROM rated) AS gap FROM words ANTI JOIN review_terms USING (term)
)
SELECT term, reviews, mean_stars, abs(gap) * sqrt(reviews) / (SELECT stddev_pop(stars) FROM rated) AS evidence,
       greatest(least(round(2 * gap), 3), -3)::INT AS suggested_weight
FROM gaps
WHERE abs(gap) >= 0.4 AND evidence >= 3
