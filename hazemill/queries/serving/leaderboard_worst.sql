-- uses: latest_city_snapshot
SELECT (row_number() OVER (ORDER BY avg_aqi DESC, city))::INTEGER AS board_rank, city, avg_aqi, aqi_category,
       dominant_pollutant, reading_date, day_over_day_change
FROM latest_city_snapshot
QUALIFY board_rank <= 10
