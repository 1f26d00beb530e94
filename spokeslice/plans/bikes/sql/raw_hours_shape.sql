SELECT count(*) AS row_count, 10 AS column_count FROM bike_hours
