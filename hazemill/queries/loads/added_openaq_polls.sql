-- What openaq_readings_ingest returns, without the ids that it is free to choose.
-- uses: first_openaq_polls, raw_openaq
SELECT * FROM first_openaq_polls ANTI JOIN raw_openaq USING (location_id, reading_time)
