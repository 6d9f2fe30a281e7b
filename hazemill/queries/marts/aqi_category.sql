-- uses: health_risk_mart
SELECT city, reading_date, avg_aqi, aqi_category FROM health_risk_mart
