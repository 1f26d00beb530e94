WITH current_readings AS (
    SELECT * FROM bike_hours WHERE "timestamp" IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY scheme_id, "timestamp")
), counted AS (
    SELECT * FROM current_readings WHERE cnt >= 0
), cells AS (
    SELECT scheme_id, cnt, unnest(['t1', 't2', 'hum', 'wind_speed']) AS measure, unnest([t1, t2, hum, wind_speed]) AS x
    FROM counted
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY scheme_id, measure ORDER BY x)
               + (count(*) OVER (PARTITION BY scheme_id, measure, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY scheme_id, measure ORDER BY cnt)
               + (count(*) OVER (PARTITION BY scheme_id, measure, cnt) - 1) / 2 AS cnt_rank
    FROM cells WHERE isfinite(x)
), varying AS (
    SELECT scheme_id, measure FROM ranked GROUP BY ALL HAVING min(x) < max(x) AND min(cnt) < max(cnt)
), correlations AS (
    SELECT scheme_id, measure, corr(x, cnt) AS pearson, corr(x_rank, cnt_rank) AS spearman
    FROM ranked JOIN varying USING (scheme_id, measure) GROUP BY ALL
)
SELECT *
FROM (SELECT scheme_id, measure, count(*) FILTER (isfinite(x)) AS pairs FROM cells GROUP BY ALL)
LEFT JOIN correlations USING (scheme_id, measure)
