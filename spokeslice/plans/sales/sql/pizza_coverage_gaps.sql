WITH missing AS (
    SELECT store_id, DATE '2024-01-01' + unnest(range(366))::INT AS "day"
    FROM (SELECT store_id FROM pizza_lines UNION SELECT NULL)
    EXCEPT
    SELECT unnest([store_id, NULL]), order_ts::DATE FROM pizza_lines
)
SELECT store_id, min("day") AS first_day, max("day") AS last_day, count(*)::INT AS missing_days
FROM (SELECT *, "day" - row_number() OVER (PARTITION BY store_id ORDER BY "day")::INT AS run FROM missing)
GROUP BY store_id, run
