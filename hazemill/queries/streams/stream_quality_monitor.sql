-- uses: raw_conform
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, inserted_at) AS period_start, count(*) AS row_count,
           count(skip_reason) AS skipped_count,
           count(*) FILTER (skip_reason IS NULL AND aqi IS NULL) AS null_aqi_count,
           count(*) FILTER (skip_reason IS NULL AND reading_time > inserted_at + INTERVAL 1 HOUR) AS future_count,
           count(*) FILTER (skip_reason IS NULL AND reading_time < inserted_at - INTERVAL 7 HOUR) AS late_count
    FROM raw_conform
    GROUP BY ALL
)
SELECT *, null_aqi_count = 0 AND future_count = 0 AS passed FROM counts
