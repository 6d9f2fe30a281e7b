-- uses: exact_readings
WITH weather AS (
    SELECT city, reading_timestamp AS weather_time, avg(temperature) AS temperature, avg(humidity) AS humidity,
           count(*) AS observations
    FROM exact_readings
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL
    GROUP BY ALL
)
SELECT r.reading_id, r.city, r.reading_timestamp, r.pm25::DOUBLE AS pm25, w.weather_time, w.temperature, w.humidity,
       coalesce(w.observations, 0) AS observation_count
FROM exact_readings r
LEFT JOIN weather w ON w.city = r.city AND w.weather_time <= r.reading_timestamp
                   AND w.weather_time > r.reading_timestamp - INTERVAL 48 HOUR
WHERE r.data_source = 'openaq'
QUALIFY row_number() OVER (PARTITION BY r.reading_id ORDER BY w.weather_time DESC) = 1
