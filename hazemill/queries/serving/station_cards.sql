-- uses: latest_station_readings
WITH aged AS (
    SELECT *, (epoch_us(TIMESTAMP '2025-03-10 12:30:00') - epoch_us(reading_time)) // 60000000 AS age
    FROM latest_station_readings
)
SELECT city_key, station_id AS uid, coalesce(aqi::VARCHAR, '-') AS aqi, latitude AS lat, longitude AS lon,
       coalesce(nullif(station_name, ''), 'Station ' || station_id) AS station_name, reading_time,
       CASE WHEN age < 2 THEN 'Just now' WHEN age < 60
           THEN age || ' min ago' ELSE (age // 60) || 'h ago' END AS age_label
FROM aged
