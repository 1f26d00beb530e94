SELECT order_id, first(store_id ORDER BY line_id) AS store_id,
       first(customer_id ORDER BY line_id) FILTER (customer_id IS NOT NULL) AS customer_id,
       min(order_ts) AS ordered_at, count(*) AS lines, count(DISTINCT item_name) AS distinct_items,
       sum(total_price) AS revenue, sum(quantity)::BIGINT AS units,
       count(*) - count(DISTINCT (store_id, customer_id, order_ts, item_name, category, item_size, quantity,
           total_price))
           AS repeated_lines,
       count(DISTINCT (store_id, customer_id, order_ts)) = 1 AS consistent
FROM pizza_lines
GROUP BY order_id
