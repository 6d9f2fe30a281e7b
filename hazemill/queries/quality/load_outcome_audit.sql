-- uses: raw_conform, raw_waqi, first_waqi_writes
WITH outcomes AS (
    SELECT coalesce(c.city, '') AS city, (SELECT count(*) FROM waqi_arrivals a WHERE a.seq = c.seq) AS copies,
           CASE WHEN skip_reason IS NOT NULL THEN 'skipped'
                WHEN EXISTS (FROM raw_waqi s WHERE s.station_id = c.station_id AND s.reading_time = c.reading_time)
                    THEN 'stored'
                WHEN seq IN (SELECT seq FROM first_waqi_writes) THEN 'inserted'
                ELSE 'superseded' END AS outcome
    FROM raw_conform c
)
SELECT city, sum(copies)::BIGINT AS delivered, sum(copies - 1)::BIGINT AS redelivered,
       count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome != 'skipped') AS attempted,
       count(*) FILTER (outcome = 'stored') AS already_stored, count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'inserted') AS inserted
FROM outcomes
GROUP BY city
