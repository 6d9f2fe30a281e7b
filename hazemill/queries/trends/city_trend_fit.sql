-- uses: city_daily_averages
WITH points AS (
    SELECT city, reading_date - max(reading_date) OVER (PARTITION BY city) AS x, avg_aqi AS y FROM city_daily_averages
)
SELECT city, count(*) AS day_count, if(count(*) > 1, regr_slope(y, x), NULL) AS slope_per_day,
       if(count(*) > 1, regr_intercept(y, x), NULL) AS fitted_last_aqi,
       if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM points
GROUP BY city
