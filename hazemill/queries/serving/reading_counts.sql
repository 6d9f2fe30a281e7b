SELECT 'city' AS scope, city, count(*) AS reading_count FROM waqi_readings GROUP BY city
UNION ALL
SELECT 'total', '', count(*) FROM waqi_readings
