-- uses: exact_daily
SELECT city, reading_date, station_count FROM exact_daily
