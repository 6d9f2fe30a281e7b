-- uses: raw_waqi
WITH gaps AS (
    SELECT *, reading_time > lag(reading_time) OVER (PARTITION BY station_id ORDER BY reading_time) + INTERVAL 24 HOUR
              AS after_gap
    FROM raw_waqi
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY station_id ORDER BY reading_time) AS session_no FROM gaps
)
SELECT station_id, min(reading_time) AS session_start, max(reading_time) AS session_end, count(*) AS reading_count,
       count(*) FILTER (aqi BETWEEN 0 AND 500) AS valid_count
FROM numbered
GROUP BY station_id, session_no
