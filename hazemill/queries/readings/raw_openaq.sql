-- The raw OpenAQ readings that staging starts from, with the AQI of their PM2.5.
-- uses: pm25_bands
SELECT r.* REPLACE (timezone('UTC', reading_time) AS reading_time, timezone('UTC', inserted_at) AS inserted_at),
       CAST(round_even(slope * (pm25::DOUBLE - low) + base, 0) AS INTEGER) AS aqi_computed
FROM openaq_readings r
LEFT JOIN pm25_bands ON pm25 >= 0 AND CAST(printf('%.1f', least(pm25::DOUBLE, 999)) AS DOUBLE) BETWEEN low AND edge
