SELECT store_id, count(*) AS orders, sum(amount)::DOUBLE / count(*) AS mean_value, min(amount) AS minimum,
       quantile_disc(amount, 0.25) AS p25, quantile_disc(amount, 0.5) AS p50, quantile_disc(amount, 0.75) AS p75,
       quantile_disc(amount, 0.99) AS p99, max(amount) AS maximum
FROM (SELECT store_id, order_id, coalesce(sum(total_price), 0) AS amount FROM pizza_lines GROUP BY ALL)
GROUP BY ROLLUP (store_id)
HAVING count(*) > 0
