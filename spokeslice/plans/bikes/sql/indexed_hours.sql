SELECT row_number() OVER (ORDER BY reading_id) - 1 AS row_index, * FROM bike_hours
