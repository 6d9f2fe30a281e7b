-- uses: health_risk_mart
SELECT city, reading_date, avg_aqi, rolling_7d_avg_aqi, is_above_7d_baseline FROM health_risk_mart
