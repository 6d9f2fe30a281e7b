-- Rebuilds the daily means and their baselines once for every run.
-- uses: exact_readings, anomaly_events_mart
WITH runs AS (
    SELECT DISTINCT reading_date + INTERVAL (6 * step) HOUR AS run_at
    FROM (SELECT DISTINCT reading_date FROM exact_readings), range(16) steps(step)
), seen AS (
    SELECT run_at, city, reading_date, round(sum(aqi * 10) / count(*))::BIGINT AS tenths
    FROM runs JOIN exact_readings ON coalesce(inserted_at, reading_timestamp) <= run_at AND reading_date <= run_at
    GROUP BY ALL
), sums AS (
    SELECT *, count(*) OVER earlier AS n, n * tenths - sum(tenths) OVER earlier AS excess,
           n * sum(tenths * tenths) OVER earlier - sum(tenths) OVER earlier * sum(tenths) OVER earlier AS spread
    FROM seen
    WINDOW earlier AS (PARTITION BY run_at, city ORDER BY reading_date ROWS 29 PRECEDING EXCLUDE CURRENT ROW)
), alerts AS (
    SELECT city, reading_date, count(*) AS flagged, min(run_at) AS first_alert_at, max(run_at) AS last_alert_at,
           arg_min(z, run_at) AS first_z
    FROM (SELECT *, round(sqrt(10000 * excess * excess * (n - 1) / nullif(n * spread, 0))) / 100 AS z FROM sums)
    WHERE excess > 0 AND z >= 2.5 AND run_at < reading_date + 4
    GROUP BY ALL
)
SELECT city, reading_date, coalesce(flagged, 0)::INTEGER AS alert_runs, first_alert_at, last_alert_at,
       first_z AS first_z_score,
       ['Medium', 'High', 'Critical'][1 + (first_z >= 3)::INTEGER + (first_z >= 4)::INTEGER] AS first_severity,
       z_score AS final_z_score, severity AS final_severity,
       CASE WHEN z_score IS NULL THEN 'retracted' WHEN flagged IS NULL THEN 'missed' ELSE 'confirmed' END AS outcome
FROM alerts FULL JOIN anomaly_events_mart USING (city, reading_date)
