-- uses: city_daily_averages
WITH ranked AS (
    SELECT city, reading_date, avg_aqi, rank() OVER (PARTITION BY reading_date ORDER BY avg_aqi DESC) AS aqi_rank,
           count(*) OVER (PARTITION BY reading_date) AS city_count
    FROM city_daily_averages
)
SELECT r.*, p.aqi_rank AS previous_rank, p.aqi_rank - r.aqi_rank AS places_worse
FROM ranked r LEFT JOIN ranked p ON p.city = r.city AND p.reading_date = r.reading_date - 1
