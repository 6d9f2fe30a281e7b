-- uses: both_marts
SELECT city, reading_date, aqi_category, avg_aqi FROM both_marts WHERE avg_aqi > 300 AND severity IS NULL
