WITH members AS (
    SELECT *, year(order_ts) AS period, unnest(['item', 'category', 'size', 'weekday', 'month']) AS dimension,
           unnest([item_name, category, item_size, dayname(order_ts), monthname(order_ts)]) AS member
    FROM pizza_lines WHERE order_ts IS NOT NULL
), amounts AS (
    SELECT period, dimension, member, unnest(['revenue', 'units', 'orders']) AS measure,
           unnest([sum(total_price), sum(quantity)::BIGINT, count(DISTINCT order_id)]) AS amount
    FROM members WHERE member IS NOT NULL GROUP BY period, dimension, member
), findings (dimension, measure, side) AS (
    VALUES ('item', 'revenue', 'most'), ('item', 'units', 'most'), ('item', 'orders', 'most'),
           ('item', 'revenue', 'least'), ('item', 'units', 'least'), ('item', 'orders', 'least'),
           ('weekday', 'orders', 'most'), ('month', 'orders', 'most'),
           ('category', 'revenue', 'most'), ('category', 'orders', 'most'), ('size', 'revenue', 'most')
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY period, dimension, measure, side
                                 ORDER BY CASE side WHEN 'most' THEN -amount ELSE amount END, member)::INT AS place
    FROM amounts JOIN findings USING (dimension, measure) WHERE amount IS NOT NULL
), earlier AS (
    SELECT * REPLACE (period + 1 AS period) FROM placed
)
SELECT make_date(period, 1, 1) AS period_start, dimension, measure, side, winner.member, winner.amount,
       formerly.amount AS previous_amount, formerly.place AS previous_place, previous_member
FROM placed winner
LEFT JOIN earlier formerly USING (period, dimension, measure, side, member)
LEFT JOIN (SELECT period, dimension, measure, side, member AS previous_member FROM earlier WHERE place = 1)
    USING (period, dimension, measure, side)
WHERE winner.place = 1
