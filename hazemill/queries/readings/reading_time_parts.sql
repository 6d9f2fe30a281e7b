-- uses: raw_waqi
SELECT id, reading_time, reading_time::DATE AS reading_date, hour(reading_time)::INTEGER AS reading_hour
FROM raw_waqi
