-- The health categories with their inclusive upper limits; the last has none in effect.
SELECT *, lag(aqi_limit, 1, -1) OVER (ORDER BY level) AS aqi_above
FROM (VALUES (1, 'Good', 50, 12.0), (2, 'Moderate', 100, 35.4), (3, 'Unhealthy for Sensitive Groups', 150, 55.4),
             (4, 'Unhealthy', 200, 150.4), (5, 'Very Unhealthy', 300, 250.4),
             (6, 'Hazardous', 999999999, 999999999.0)) AS categories (level, category, aqi_limit, pm25_limit)
