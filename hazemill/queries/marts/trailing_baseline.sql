-- uses: city_daily_averages
SELECT city, reading_date, count(*) OVER earlier AS baseline_days, avg(avg_aqi) OVER earlier AS baseline_mean,
       stddev_samp(round(avg_aqi * 10)) OVER earlier / 10 AS baseline_stddev
FROM city_daily_averages
WINDOW earlier AS (PARTITION BY city ORDER BY reading_date ROWS 29 PRECEDING EXCLUDE CURRENT ROW)
