WITH amounts AS (
    SELECT item_name, unnest(['revenue', 'units', 'orders']) AS measure,
           unnest([sum(total_price), sum(quantity)::BIGINT, count(DISTINCT order_id)]) AS amount
    FROM pizza_lines WHERE item_name IS NOT NULL GROUP BY item_name
), placed AS (
    SELECT measure, unnest(['best', 'worst']) AS side, item_name,
           unnest([1 + (SELECT count(*) FROM amounts b WHERE b.measure = a.measure AND b.amount > a.amount),
                   1 + (SELECT count(*) FROM amounts b WHERE b.measure = a.measure AND b.amount < a.amount)])::INT
                       AS place,
           amount
    FROM amounts a WHERE amount IS NOT NULL
)
SELECT * FROM placed WHERE place <= 5
