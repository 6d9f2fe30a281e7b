-- uses: first_waqi_writes
SELECT * EXCLUDE (seq) FROM first_waqi_writes
