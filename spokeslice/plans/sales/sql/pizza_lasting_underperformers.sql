WITH sold AS (
    SELECT date_trunc('month', order_ts)::DATE AS month_start, item_name, sum(quantity) AS quantity
    FROM pizza_lines GROUP BY ALL
), listed AS (
    SELECT DISTINCT month_start, item_name
    FROM (SELECT DISTINCT month_start FROM sold) JOIN pizza_menu ON valid_from <= month_start
), weak AS (
    SELECT month_start, item_name, coalesce(quantity, 0) AS units
    FROM listed LEFT JOIN sold USING (month_start, item_name)
    QUALIFY rank() OVER (PARTITION BY month_start ORDER BY units) <= 5
), runs AS (
    SELECT *, month_start - to_months(row_number() OVER (PARTITION BY item_name ORDER BY month_start)::INT) AS run
    FROM weak
)
SELECT item_name, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS weak_months,
       sum(units)::BIGINT AS units
FROM runs
GROUP BY item_name, run
HAVING count(*) >= 3
