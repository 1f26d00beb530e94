WITH texts AS (
    SELECT review_id, date_trunc('month', posted_at)::DATE AS month_start, string_split_regex(body, '[.!?\n]') AS parts
    FROM (SELECT DISTINCT * FROM diner_reviews) WHERE posted_at IS NOT NULL
), sentences AS (
    SELECT review_id, month_start, unnest(range(len(parts))) AS number, unnest(parts) AS sentence FROM texts
), mentioned AS (
    SELECT DISTINCT review_id, month_start, number, aspect,
           coalesce(sum(weight) OVER (PARTITION BY review_id, number), 0) AS score
    FROM (SELECT *, unnest(regexp_extract_all(lower(sentence), '\p{L}+')) AS term FROM sentences)
    JOIN review_terms USING (term)
)
SELECT aspect, month_start, count(*) AS mentions, count(DISTINCT review_id) AS reviews,
       count(*) FILTER (score > 0) AS positive, count(*) FILTER (score < 0) AS negative, avg(score) AS mean_score
FROM mentioned
WHERE aspect IS NOT NULL
GROUP BY ALL
