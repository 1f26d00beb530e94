WITH RECURSIVE trips AS (
    SELECT DISTINCT * FROM bike_trips
    WHERE origin_id <> destination_id
      AND origin_id IN (SELECT station_id FROM bike_stations)
      AND destination_id IN (SELECT station_id FROM bike_stations)
), linked AS (
    SELECT a, b
    FROM (SELECT unnest([origin_id, destination_id]) AS a, unnest([destination_id, origin_id]) AS b FROM trips)
    GROUP BY ALL HAVING count(*) >= 5
), reach (station_id, reached) AS (
    SELECT station_id, station_id FROM bike_stations
    UNION
    SELECT station_id, b FROM reach JOIN linked ON a = reached
)
SELECT station_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE a = station_id) AS links
FROM reach
GROUP BY station_id
