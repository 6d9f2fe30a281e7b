-- uses: both_marts
-- swaps: exact_readings for sound_readings
SELECT * FROM both_marts
