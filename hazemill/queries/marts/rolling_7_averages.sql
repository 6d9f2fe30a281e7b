-- uses: city_daily_averages
SELECT city, reading_date, avg_aqi, rolling_7d_avg_aqi, rolling_7d_avg_pm25 FROM city_daily_averages
