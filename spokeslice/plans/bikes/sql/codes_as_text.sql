SELECT * REPLACE (
    CASE WHEN isnan(weather_code) THEN 'NaN' ELSE replace(weather_code::VARCHAR, 'inf', 'Infinity') END AS weather_code,
    CASE WHEN isnan(season) THEN 'NaN' ELSE replace(season::VARCHAR, 'inf', 'Infinity') END AS season
)
FROM bike_hours
