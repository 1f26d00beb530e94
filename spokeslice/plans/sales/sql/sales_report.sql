WITH members AS (
    SELECT *, unnest(['total', 'item', 'category', 'size', 'weekday', 'month']) AS dimension,
           unnest([NULL, item_name, category, item_size, dayname(order_ts), monthname(order_ts)]) AS member
    FROM pizza_lines
)
SELECT dimension, member,
       sum(total_price) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       revenue::DOUBLE / nullif(orders, 0) AS avg_order_value, units / nullif(orders, 0) AS avg_units_per_order
FROM members
GROUP BY dimension, member
