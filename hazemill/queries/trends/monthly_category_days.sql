-- uses: both_marts, health_categories
SELECT city, date_trunc('month', reading_date)::DATE AS month_start, count(*) AS day_count,
       count(*) FILTER (level = 1) AS good_days, count(*) FILTER (level = 2) AS moderate_days,
       count(*) FILTER (level = 3) AS sensitive_days, count(*) FILTER (level = 4) AS unhealthy_days,
       count(*) FILTER (level = 5) AS very_unhealthy_days, count(*) FILTER (level = 6) AS hazardous_days,
       count(severity) AS anomaly_days, avg(avg_aqi) AS mean_aqi, median(avg_aqi) AS median_aqi,
       max(avg_aqi) AS worst_aqi
FROM both_marts JOIN health_categories ON category = aqi_category
GROUP BY ALL
