-- The first loadable arrival of each station and time.
-- uses: raw_conform
SELECT * EXCLUDE (skip_reason)
FROM raw_conform
WHERE skip_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY station_id, reading_time ORDER BY seq) = 1
