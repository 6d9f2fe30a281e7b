-- uses: exact_readings
WITH dated AS (
    SELECT *, if(isodow(reading_date) > 5, 'weekend', 'weekday') AS day_type,
           avg(aqi) OVER (PARTITION BY city) AS city_mean
    FROM exact_readings
)
SELECT city, day_type, reading_hour, count(*) AS reading_count, avg(aqi) AS mean_aqi, avg(pm25) AS mean_pm25,
       avg(aqi) / nullif(max(city_mean), 0) AS aqi_ratio
FROM dated
GROUP BY city, day_type, reading_hour
