-- uses: health_risk_mart
WITH dated AS (
    SELECT *, max(reading_date) OVER (PARTITION BY city) AS newest FROM health_risk_mart
), bad_days AS (
    SELECT *, reading_date - (row_number() OVER (PARTITION BY city ORDER BY reading_date))::INTEGER AS island
    FROM dated
    WHERE avg_aqi > 100
)
SELECT city, min(reading_date) AS start_date, max(reading_date) AS end_date, count(*) AS day_count,
       avg(avg_aqi) AS mean_aqi, max(avg_aqi) AS peak_aqi,
       first(reading_date ORDER BY avg_aqi DESC, reading_date) AS peak_date,
       arg_max(aqi_category, avg_aqi) AS peak_category, bool_or(reading_date = newest) AS is_ongoing
FROM bad_days
GROUP BY city, island
