-- uses: scored_days
SELECT city, reading_date, avg_aqi::DOUBLE AS avg_aqi, n AS baseline_days, total / (n * 10) AS baseline_mean,
       sqrt(spread / nullif(n * (n - 1), 0)) / 10 AS baseline_stddev, z_score
FROM scored_days
