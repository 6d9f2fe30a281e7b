-- uses: both_marts
-- swaps: raw_waqi for waqi_after_arrivals
SELECT * FROM both_marts
