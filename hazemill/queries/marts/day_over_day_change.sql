-- uses: health_risk_mart
SELECT city, reading_date, avg_aqi, day_over_day_change FROM health_risk_mart
