WITH entries AS (
    SELECT order_id, item_name, coalesce(sum(total_price), 0) AS own
    FROM pizza_lines WHERE item_name IS NOT NULL AND quantity > 0 GROUP BY ALL
), baskets AS (
    SELECT order_id, count(*) AS items, sum(own) AS whole FROM entries GROUP BY ALL
)
SELECT item_name, count(*) AS orders, count(*) FILTER (items = 1) AS sole_item_orders, sum(own) AS revenue,
       sum(whole - own) AS companion_revenue, sum(whole) AS revenue_at_risk
FROM entries JOIN baskets USING (order_id)
GROUP BY ALL
