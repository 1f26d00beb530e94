SELECT weather_code, count(*) AS "count"
FROM bike_hours
WHERE NOT isnan(weather_code)
GROUP BY 1
ORDER BY 2 DESC, 1
