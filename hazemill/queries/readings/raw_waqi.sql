-- The raw WAQI readings that staging starts from.
SELECT * REPLACE (timezone('UTC', reading_time) AS reading_time, timezone('UTC', inserted_at) AS inserted_at)
FROM waqi_readings
