WITH members AS (
    SELECT *, unnest(['total', 'item', 'category', 'size', 'weekday', 'month']) AS dimension,
           unnest([NULL, item_name, category, item_size, dayname(order_ts), monthname(order_ts)]) AS member
    FROM pizza_lines WHERE year(order_ts) = 2024
), amounts AS (
    SELECT dimension, member, unnest(['revenue', 'units', 'orders']) AS measure,
           unnest([sum(total_price), sum(quantity)::BIGINT, count(DISTINCT order_id)]) AS amount
    FROM members WHERE member IS NOT NULL GROUP BY dimension, member
), findings (dimension, measure, side, places) AS (
    VALUES ('item', 'revenue', 'most', 1), ('item', 'units', 'most', 1), ('item', 'orders', 'most', 1),
           ('item', 'revenue', 'least', 1), ('item', 'units', 'least', 1), ('item', 'orders', 'least', 1),
           ('weekday', 'orders', 'most', 2), ('month', 'orders', 'most', 2),
           ('category', 'revenue', 'most', 1), ('category', 'orders', 'most', 1), ('size', 'revenue', 'most', 1)
)
SELECT dimension, measure, side,
       row_number() OVER (PARTITION BY dimension, measure, side
                          ORDER BY CASE side WHEN 'most' THEN -amount ELSE amount END, member)::INT AS place,
       member, amount
FROM amounts JOIN findings USING (dimension, measure)
WHERE amount IS NOT NULL
QUALIFY place <= places
