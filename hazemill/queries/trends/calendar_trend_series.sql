-- uses: city_daily_averages
WITH calendar AS (
    SELECT city, unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE AS reading_date
    FROM city_daily_averages
    GROUP BY city
), bracketed AS (
    SELECT c.city, c.reading_date, if(b.reading_date = c.reading_date, b.avg_aqi, NULL) AS observed,
           b.avg_aqi AS before_aqi, a.avg_aqi AS after_aqi,
           c.reading_date - b.reading_date AS passed, a.reading_date - b.reading_date AS span
    FROM calendar c
    ASOF JOIN city_daily_averages b ON b.city = c.city AND b.reading_date <= c.reading_date
    ASOF JOIN city_daily_averages a ON a.city = c.city AND a.reading_date >= c.reading_date
)
SELECT city, reading_date, coalesce(observed, before_aqi + (after_aqi - before_aqi) * passed / span) AS aqi,
       greatest(span - 1, 0)::INTEGER AS gap_days, avg(observed) OVER seven_days AS calendar_7d_avg_aqi,
       (count(observed) OVER seven_days)::INTEGER AS observed_7d
FROM bracketed
WINDOW seven_days AS (PARTITION BY city ORDER BY reading_date ROWS 6 PRECEDING)
