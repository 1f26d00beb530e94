WITH weekdays (weekday, weekday_name) AS (
    VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'),
    (7, 'Sunday')
), slots AS (
    SELECT *, unnest(['night', 'morning', 'afternoon', 'evening']) AS daypart,
           unnest([0, 6, 12, 17]) AS first_hour, unnest([5, 11, 16, 23]) AS last_hour
    FROM weekdays
)
SELECT weekday, daypart, weekday_name,
       count(DISTINCT order_id) FILTER (hour(order_ts) BETWEEN first_hour AND last_hour) AS orders,
       count(DISTINCT order_id) AS weekday_orders
FROM slots LEFT JOIN pizza_lines ON isodow(order_ts) = weekday AND order_ts IS NOT NULL
GROUP BY ALL
