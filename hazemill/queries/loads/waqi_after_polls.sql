-- The raw WAQI readings once the landed polls are loaded.
-- uses: raw_waqi, added_waqi_polls
SELECT * FROM raw_waqi UNION ALL BY NAME SELECT * FROM added_waqi_polls
