-- uses: exact_readings, health_categories
WITH means AS (
    SELECT city, reading_date, data_source, round(sum(aqi * 10) / count(*))::INTEGER * 0.1 AS aqi
    FROM exact_readings
    GROUP BY ALL
), labelled AS (
    SELECT means.*, category FROM means JOIN health_categories ON aqi > aqi_above AND aqi <= aqi_limit
)
SELECT city, count(*) AS shared_days, avg(w.aqi - o.aqi) AS mean_difference,
       avg(abs(w.aqi - o.aqi)) AS mean_abs_difference,
       if(min(w.aqi) < max(w.aqi) AND min(o.aqi) < max(o.aqi), corr(w.aqi, o.aqi), NULL) AS correlation,
       count(*) FILTER (w.category = o.category) AS same_category_days
FROM labelled w JOIN labelled o USING (city, reading_date)
WHERE w.data_source = 'waqi' AND o.data_source = 'openaq'
GROUP BY city
