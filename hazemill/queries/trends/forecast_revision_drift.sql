-- uses: forecast_revisions
WITH steps AS (
    SELECT *, abs(avg_value - lag(avg_value) OVER (PARTITION BY city, forecast_day, pollutant ORDER BY seq)) AS step
    FROM forecast_revisions
    WHERE avg_value IS NOT NULL
)
SELECT city, forecast_day, pollutant, count(*) AS revision_count, arg_min(avg_value, seq)::DOUBLE AS first_avg,
       arg_max(avg_value, seq)::DOUBLE AS last_avg,
       (arg_max(avg_value, seq) - arg_min(avg_value, seq))::DOUBLE AS net_change,
       count(*) FILTER (step > 0) AS change_count, max(step)::DOUBLE AS largest_step
FROM steps
GROUP BY city, forecast_day, pollutant
