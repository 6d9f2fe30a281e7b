-- uses: exact_readings
WITH gaps AS (
    SELECT data_source, station_id, reading_timestamp AS silent_from, city,
           lead(reading_timestamp) OVER (PARTITION BY data_source, station_id ORDER BY reading_timestamp) AS resumed_at,
           epoch_us(coalesce(resumed_at, TIMESTAMP '2025-03-10 12:30:00')) - epoch_us(reading_timestamp) AS silence
    FROM exact_readings
    WHERE reading_timestamp <= TIMESTAMP '2025-03-10 12:30:00'
)
SELECT * EXCLUDE (silence), silence // 3600000000 AS silent_hours FROM gaps WHERE silence > 48 * 3600000000
