-- The cleaned readings that a repair leaves. Rows without a measurement were never among them.
-- uses: exact_readings
SELECT * FROM exact_readings WHERE reading_timestamp <= TIMESTAMP '2025-03-10 13:30:00'
