WITH lines AS (
    SELECT * EXCLUDE (line_id) FROM pizza_lines WHERE year(order_ts) = 2024
), medians AS (
    SELECT item_name, item_size, quantity, list(total_price ORDER BY total_price)[(count(*) + 1) // 2] AS median_price
    FROM lines WHERE total_price IS NOT NULL GROUP BY ALL
), variants AS (
    SELECT 'as_recorded' AS scenario, * FROM lines
    UNION ALL SELECT DISTINCT 'no_repeats', * FROM lines
    UNION ALL SELECT 'no_refunds', * FROM lines WHERE (quantity < 0 OR total_price < 0) IS NOT TRUE
    UNION ALL SELECT 'complete_orders', * FROM lines
        WHERE order_id NOT IN (SELECT order_id FROM lines WHERE item_name IS NULL OR quantity IS NULL OR total_price IS NULL)
    UNION ALL SELECT 'prices_filled', lines.* REPLACE (coalesce(total_price, median_price) AS total_price)
        FROM lines LEFT JOIN medians USING (item_name, item_size, quantity)
), items AS (
    SELECT scenario, item_name, sum(total_price) AS earned FROM variants
    WHERE item_name IS NOT NULL AND total_price IS NOT NULL GROUP BY ALL
), extremes AS (
    SELECT scenario, first(item_name ORDER BY earned DESC, item_name) AS best_item,
           first(item_name ORDER BY earned, item_name) AS worst_item
    FROM items GROUP BY ALL
)
SELECT scenario, sum(total_price) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       revenue::DOUBLE / orders AS avg_order_value, units / orders AS avg_units_per_order, best_item, worst_item
FROM (SELECT unnest(['as_recorded', 'no_repeats', 'no_refunds', 'complete_orders', 'prices_filled']) AS scenario)
LEFT JOIN variants USING (scenario) LEFT JOIN extremes USING (scenario)
GROUP BY scenario, best_item, worst_item
