-- uses: exact_daily
WITH RECURSIVE passes AS (
    SELECT city, count(*) AS day_count, 0 AS round_count, list((avg_aqi * 10)::HUGEINT) AS kept
    FROM exact_daily
    GROUP BY city
    UNION ALL
    SELECT city, day_count, round_count + 1, inliers
    FROM (SELECT *, list_filter(kept, lambda t: 4 * (n - 1) * (n * t - total) * (n * t - total)
                                                <= 25 * n * (n * squares - total * total)) AS inliers
          FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total,
                       list_sum(list_transform(kept, lambda t: t * t)) AS squares
                FROM passes))
    WHERE len(inliers) < n
)
SELECT city, day_count, len(kept) AS kept_days, round_count, list_avg(kept) / 10 AS baseline_mean,
       list_stddev_samp(kept) / 10 AS baseline_stddev
FROM passes
QUALIFY round_count = max(round_count) OVER (PARTITION BY city)
