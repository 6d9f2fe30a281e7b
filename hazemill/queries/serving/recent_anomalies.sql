-- uses: anomaly_events_mart
SELECT (row_number() OVER (ORDER BY reading_date DESC, city))::INTEGER AS sort_order, city, reading_date,
       COLUMNS('_aqi$'), pct_above_baseline, severity, dominant_pollutant, city_lat AS latitude, city_lon AS longitude
FROM anomaly_events_mart
WHERE reading_date >= DATE '2025-02-08'
QUALIFY sort_order <= 50
