SELECT row_index, CASE WHEN row_index < 5 THEN 'head' ELSE 'tail' END AS side, * EXCLUDE (row_index)
FROM (SELECT row_number() OVER (ORDER BY reading_id) - 1 AS row_index, * FROM bike_hours)
WHERE row_index < 5 OR row_index >= (SELECT count(*) - 5 FROM bike_hours)
