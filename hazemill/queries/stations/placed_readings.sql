-- The cleaned readings that have a usable position.
-- uses: exact_readings
SELECT * FROM exact_readings
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
