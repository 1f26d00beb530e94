SELECT * EXCLUDE (season),
       CASE season WHEN 0 THEN 'spring' WHEN 1 THEN 'summer' WHEN 2 THEN 'autumn' WHEN 3 THEN 'winter'
       END AS season
FROM bike_hours
