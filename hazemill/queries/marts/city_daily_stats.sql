-- uses: city_daily_averages
SELECT city, reading_date, COLUMNS('^(avg|max|min)_'), reading_count FROM city_daily_averages
