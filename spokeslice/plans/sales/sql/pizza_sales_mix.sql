SELECT dimension, member,
       sum(total_price) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       revenue::DOUBLE / (SELECT nullif(sum(total_price), 0)::DOUBLE FROM pizza_lines) AS revenue_share,
       orders / (SELECT count(DISTINCT order_id) FROM pizza_lines) AS order_share
FROM (SELECT *, unnest(['category', 'size']) AS dimension, unnest([category, item_size]) AS member FROM pizza_lines)
GROUP BY dimension, member
