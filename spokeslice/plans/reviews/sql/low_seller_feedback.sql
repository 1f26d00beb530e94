WITH low_sellers AS (
    SELECT row_number() OVER (ORDER BY revenue, item_name)::INT AS place, *
    FROM (SELECT item_name, coalesce(sum(total_price), 0) AS revenue
          FROM pizza_lines WHERE year(order_ts) = 2024 AND item_name IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
), reviews_once AS (
    SELECT DISTINCT * FROM diner_reviews
), mentions AS (
    SELECT item_name, aspect, count(DISTINCT review_id) AS n
    FROM (SELECT *, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS term FROM reviews_once WHERE stars IN (1, 2))
    JOIN review_terms USING (term)
    WHERE aspect IS NOT NULL GROUP BY ALL
)
SELECT place, item_name, revenue, count(review_id) AS reviews, count(*) FILTER (stars IN (1, 2)) AS low_reviews,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars,
       (SELECT first(aspect ORDER BY n DESC, aspect) FROM mentions m WHERE m.item_name = low_sellers.item_name)
           AS main_aspect
FROM low_sellers LEFT JOIN reviews_once USING (item_name)
GROUP BY place, item_name, revenue
