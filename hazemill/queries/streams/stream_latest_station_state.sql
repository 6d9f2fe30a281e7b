-- uses: first_waqi_writes, health_categories
SELECT station_id, city, reading_time, aqi, category AS aqi_category, latitude, longitude
FROM first_waqi_writes JOIN health_categories ON aqi > aqi_above AND aqi <= least(aqi_limit, 500)
QUALIFY reading_time = max(reading_time) OVER (PARTITION BY station_id)
