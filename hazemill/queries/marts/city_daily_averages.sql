-- uses: exact_daily
SELECT city, reading_date, avg_aqi::DOUBLE AS avg_aqi, max_aqi, min_aqi,
       COLUMNS('^(avg_pm25|max_pm25|avg_pm10|avg_no2|avg_o3|city_lat|city_lon)$')::DOUBLE,
       reading_count, station_count, dominant_pollutant, COLUMNS('^rolling_')::DOUBLE
FROM exact_daily
