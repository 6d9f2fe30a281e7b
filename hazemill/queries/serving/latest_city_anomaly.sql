-- uses: anomaly_events_mart
SELECT lower(city) AS city_key, city, reading_date, COLUMNS('_aqi$'), pct_above_baseline, severity, dominant_pollutant
FROM anomaly_events_mart
WHERE reading_date >= DATE '2025-03-07'
QUALIFY row_number() OVER (PARTITION BY lower(city) ORDER BY reading_date DESC, city) = 1
