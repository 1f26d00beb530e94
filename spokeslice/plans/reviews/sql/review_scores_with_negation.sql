WITH reviews AS (
    SELECT DISTINCT review_id, regexp_extract_all(lower(body), '\p{L}+|[.!?\n,;:]') AS pieces FROM diner_reviews
), placed AS (
    SELECT review_id, unnest(pieces) AS term, generate_subscripts(pieces, 1) AS place FROM reviews
), governed AS (
    SELECT review_id, term,
           CASE WHEN lag(term) OVER in_order
                     IN ('very', 'really', 'so', 'too', 'that', 'quite', 'exactly', 'particularly', 'a', 'the')
                THEN lag(term, 2) OVER in_order ELSE lag(term) OVER in_order
           END IN ('not', 'never', 'no', 'nor', 'hardly', 'barely', 't') AS negated
    FROM placed WINDOW in_order AS (PARTITION BY review_id ORDER BY place)
), scores AS (
    SELECT review_id, count(weight) FILTER (negated) AS negated_words, coalesce(sum(weight), 0)::BIGINT AS plain_score,
           coalesce(sum(CASE WHEN negated THEN -weight ELSE weight END), 0)::BIGINT AS score
    FROM reviews LEFT JOIN (governed JOIN review_terms USING (term)) USING (review_id)
    GROUP BY ALL
)
SELECT *, CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS polarity FROM scores
