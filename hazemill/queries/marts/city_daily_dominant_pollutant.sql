-- uses: exact_daily
SELECT city, reading_date, dominant_pollutant FROM exact_daily
