-- uses: health_risk_mart
SELECT city, reading_date, avg_aqi, risk_score FROM health_risk_mart
