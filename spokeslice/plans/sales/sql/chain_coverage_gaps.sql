WITH missing AS (
    SELECT DATE '2024-01-01' + unnest(range(366))::INT AS "day"
    EXCEPT
    SELECT order_ts::DATE FROM pizza_lines
)
SELECT min("day") AS first_day, max("day") AS last_day, count(*)::INT AS missing_days
FROM (SELECT *, "day" - row_number() OVER (ORDER BY "day")::INT AS run FROM missing)
GROUP BY run
