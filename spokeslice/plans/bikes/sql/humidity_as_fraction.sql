SELECT * REPLACE (hum / 100 AS hum) FROM bike_hours
