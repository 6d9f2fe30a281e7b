-- What waqi_insert_if_absent returns, without the ids that it is free to choose.
-- uses: first_waqi_writes, raw_waqi
SELECT * EXCLUDE (seq) FROM first_waqi_writes ANTI JOIN raw_waqi USING (station_id, reading_time)
