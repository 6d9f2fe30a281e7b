-- uses: scored_days
SELECT city, reading_date, avg_aqi::DOUBLE AS anomaly_aqi, round(total / n) / 10 AS baseline_mean_aqi,
       round(sqrt(100 * spread / (n * (n - 1)))) / 100 AS baseline_stddev, z_score,
       round(1000 * excess / total) / 10 AS pct_above_baseline, dominant_pollutant, station_count,
       COLUMNS('^city_')::DOUBLE,
       ['Medium', 'High', 'Critical'][1 + (z_score >= 3)::INTEGER + (z_score >= 4)::INTEGER] AS severity
FROM scored_days
WHERE z_score >= 2.5 AND tenths > 0
