WITH cells AS (
    SELECT unnest(['cnt', 't1', 't2', 'hum', 'wind_speed']) AS name, unnest([cnt, t1, t2, hum, wind_speed]) AS x
    FROM bike_hours
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM (SELECT unnest(['cnt', 't1', 't2', 'hum', 'wind_speed']) AS column_name)
LEFT JOIN cells ON name = column_name AND isfinite(x)
GROUP BY 1
