-- uses: health_risk_mart
SELECT lower(city) AS city_key,
       (row_number() OVER (PARTITION BY lower(city) ORDER BY reading_date, city))::INTEGER AS sort_order,
       city, reading_date, COLUMNS('^(avg|max|min)_aqi$'), aqi_category, risk_score, dominant_pollutant,
       COLUMNS('^avg_(pm25|pm10|no2|o3)$'), rolling_7d_avg_aqi, day_over_day_change,
       city_lat AS latitude, city_lon AS longitude
FROM health_risk_mart
WHERE reading_date >= DATE '2025-02-08'
