-- uses: city_daily_averages
SELECT city, reading_date, city_lat, city_lon FROM city_daily_averages
