-- The raw WAQI readings once the waiting flat rows are loaded.
-- uses: raw_waqi, added_waqi_arrivals
SELECT * FROM raw_waqi UNION ALL BY NAME SELECT * FROM added_waqi_arrivals
