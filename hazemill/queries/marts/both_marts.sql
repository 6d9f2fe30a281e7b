-- The risk mart with the anomaly mart's verdicts. Over the loaded raw tables, this is what a run returns.
-- uses: health_risk_mart, anomaly_events_mart
SELECT city, reading_date, avg_aqi, avg_pm25, reading_count, r.station_count, r.dominant_pollutant, rolling_7d_avg_aqi,
       aqi_category, risk_score, day_over_day_change, is_above_7d_baseline, z_score, severity
FROM health_risk_mart r LEFT JOIN anomaly_events_mart USING (city, reading_date)
