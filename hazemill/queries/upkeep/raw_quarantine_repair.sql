-- uses: both_marts, repaired_marts
WITH judged AS (
    SELECT 'waqi' AS data_source, id, if(aqi IS NULL, 'no_null_aqi', NULL) AS unmeasured, city, reading_time
    FROM raw_waqi
    UNION ALL
    SELECT 'openaq', id, if(coalesce(pm25, pm10, no2, o3, co, so2) IS NULL, 'no_null_parameters', NULL),
           city, reading_time
    FROM raw_openaq
)
SELECT data_source, id, coalesce(unmeasured, 'no_future_timestamps') AS check_name, j.city, reading_time,
       o.avg_aqi AS old_avg_aqi, n.avg_aqi AS new_avg_aqi, o.severity AS old_severity, n.severity AS new_severity
FROM judged j
LEFT JOIN both_marts o ON o.city = trim(j.city, ' ') AND o.reading_date = reading_time::DATE
LEFT JOIN repaired_marts n ON n.city = trim(j.city, ' ') AND n.reading_date = reading_time::DATE
WHERE unmeasured IS NOT NULL OR reading_time > TIMESTAMP '2025-03-10 13:30:00'
