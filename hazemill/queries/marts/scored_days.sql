-- Each city-day with sums over its baseline in tenths, from which its z-score follows exactly.
-- uses: exact_daily
WITH sums AS (
    SELECT *, count(*) OVER earlier AS n, sum(tenths) OVER earlier AS total,
           sum(tenths * tenths) OVER earlier AS squares
    FROM (SELECT *, (avg_aqi * 10)::BIGINT AS tenths FROM exact_daily)
    WINDOW earlier AS (PARTITION BY city ORDER BY reading_date ROWS 29 PRECEDING EXCLUDE CURRENT ROW)
)
SELECT *, n * tenths - total AS excess, n * squares - total * total AS spread,
       sign(excess) * round(sqrt(10000 * excess * excess * (n - 1) / nullif(n * spread, 0))) / 100 AS z_score
FROM sums
