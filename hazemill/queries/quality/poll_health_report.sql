-- uses: opened_responses, city_feed_fallback
WITH responses AS (
    SELECT *, if(is_waqi, 'waqi', 'openaq') AS provider, concat_ws('/', poll_id, kind, '#' || entity_id) AS request,
           bool_or(outcome = 'usable') OVER same_request AS any_usable,
           bool_and(outcome = 'usable') OVER same_request AS all_usable,
           seq IN (SELECT seq FROM city_feed_fallback) AS is_fallback
    FROM opened_responses
    WHERE is_waqi OR kind IN ('locations', 'latest')
    WINDOW same_request AS (PARTITION BY city, poll_id, kind, entity_id)
)
SELECT provider, city, count(DISTINCT poll_id) AS poll_count, count(*) AS response_count,
       count(*) FILTER (outcome = 'malformed') AS malformed_count,
       count(*) FILTER (outcome = 'refused') AS refused_count,
       count(*) FILTER (outcome = 'empty') AS empty_count,
       count(DISTINCT request) FILTER (NOT any_usable) AS lost_requests,
       count(DISTINCT request) FILTER (any_usable AND NOT all_usable) AS recovered_requests,
       count(*) FILTER (is_fallback) AS fallback_readings
FROM responses
GROUP BY provider, city
