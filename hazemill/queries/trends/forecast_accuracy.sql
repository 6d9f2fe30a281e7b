-- uses: exact_daily
WITH pairs AS (
    SELECT f.*, CASE pollutant WHEN 'pm25' THEN avg_pm25 WHEN 'pm10' THEN avg_pm10 WHEN 'o3'
           THEN avg_o3 END AS observed,
           avg_value - observed AS miss
    FROM waqi_forecasts f JOIN exact_daily d ON d.city = f.city AND d.reading_date = f.forecast_day
)
SELECT city, pollutant, count(*) AS day_count, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       sqrt(avg(miss ** 2)) AS rmse, count(*) FILTER (observed BETWEEN min_value AND max_value) AS days_in_range
FROM pairs
WHERE miss IS NOT NULL
GROUP BY city, pollutant
