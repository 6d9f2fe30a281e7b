-- uses: both_marts
-- swaps: raw_waqi for waqi_after_polls
SELECT * FROM both_marts
