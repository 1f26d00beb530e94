SELECT grouping(store_id, month_start, category, item_size)::INT AS rolled_up,
       store_id, month_start, category, item_size,
       sum(total_price) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       revenue::DOUBLE / nullif(orders, 0) AS avg_order_value, units / nullif(orders, 0) AS avg_units_per_order
FROM (SELECT *, date_trunc('month', order_ts)::DATE AS month_start FROM pizza_lines)
GROUP BY CUBE (store_id, month_start, category, item_size)
HAVING count(*) > 0
