-- uses: exact_readings
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, reading_timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM exact_readings
    WHERE data_source = 'waqi'
)
SELECT city, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS reading_count,
       avg(aqi) AS mean_aqi, max(aqi) AS max_aqi, avg(pm25) AS mean_pm25
FROM windowed
GROUP BY city, window_start
