-- uses: health_risk_mart
SELECT city, reading_date, avg_aqi, aqi_category, risk_score, dominant_pollutant, COLUMNS('^avg_(pm25|pm10|no2|o3)$'),
       rolling_7d_avg_aqi, city_lat AS latitude, city_lon AS longitude, station_count, day_over_day_change,
       is_above_7d_baseline
FROM health_risk_mart
QUALIFY reading_date = max(reading_date) OVER (PARTITION BY city)
