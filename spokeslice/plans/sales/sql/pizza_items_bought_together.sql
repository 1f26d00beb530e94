WITH baskets AS (
    SELECT DISTINCT order_id, item_name FROM pizza_lines WHERE item_name IS NOT NULL AND quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_name) AS n FROM baskets
), pairs AS (
    SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS orders_both, a.n AS orders_a, b.n AS orders_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.item_name < b.item_name
    GROUP BY ALL
)
SELECT *, orders_both / (SELECT count(DISTINCT order_id) FROM baskets) AS support,
       orders_both / orders_a AS confidence_ab, orders_both / orders_b AS confidence_ba,
       (SELECT count(DISTINCT order_id) FROM baskets) * orders_both / (orders_a * orders_b) AS lift
FROM pairs
