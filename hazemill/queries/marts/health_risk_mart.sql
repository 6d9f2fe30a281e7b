-- uses: exact_daily, health_categories
SELECT city, reading_date, avg_aqi::DOUBLE AS avg_aqi, max_aqi, min_aqi,
       COLUMNS('^avg_(pm25|pm10|no2|o3)$')::DOUBLE, COLUMNS('^rolling_')::DOUBLE, COLUMNS('^city_')::DOUBLE,
       reading_count, station_count, dominant_pollutant, category AS aqi_category,
       least(round(avg_aqi * 10 / 3), 1000) / 10 AS risk_score,
       (avg_aqi - lag(avg_aqi) OVER timeline)::DOUBLE AS day_over_day_change,
       avg_aqi * 5 > rolling_7d_avg_aqi * 6 AS is_above_7d_baseline
FROM exact_daily JOIN health_categories ON avg_aqi > aqi_above AND avg_aqi <= aqi_limit
WINDOW timeline AS (PARTITION BY city ORDER BY reading_date)
