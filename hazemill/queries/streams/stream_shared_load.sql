-- What the three outputs hold when each is computed on its own.
-- uses: stream_mart_refresh, stream_spike_alerts, waqi_after_arrivals, health_categories
WITH outputs AS (
    SELECT 'mart' AS output_name, city AS subject, reading_date::TIMESTAMP AS subject_time, city, avg_aqi AS aqi,
           z_score, severity
    FROM stream_mart_refresh
    UNION ALL
    SELECT 'alert', station_id::VARCHAR, reading_time, city, aqi, z_score, severity FROM stream_spike_alerts
    UNION ALL
    SELECT 'state', station_id::VARCHAR, reading_time, city, aqi, NULL, NULL
    FROM waqi_after_arrivals
    WHERE aqi BETWEEN 0 AND 500
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY reading_time DESC, id) = 1
)
SELECT output_name, subject, subject_time, city, aqi, category AS aqi_category, z_score, severity
FROM outputs JOIN health_categories ON aqi > aqi_above AND aqi <= aqi_limit
