-- Each distinct response with its outcome and its payload as JSON.
WITH parsed AS (
    SELECT DISTINCT seq, poll_id, kind, city, country, entity_id, timezone('UTC', fetched_at) AS fetched_at,
           kind IN ('bounds', 'station_feed', 'city_feed') AS is_waqi,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document
    FROM provider_responses
), counted AS (
    SELECT *, json_extract(document, CASE WHEN is_waqi THEN '$.data' ELSE '$.results' END) AS payload,
           CASE WHEN kind IN ('bounds', 'locations', 'latest') THEN json_array_length(payload)
                WHEN is_waqi AND len(json_keys(payload)) > 0 THEN 1 END AS members
    FROM parsed
)
SELECT * EXCLUDE (document),
       CASE WHEN regexp_full_match(entity_id, '[0-9]+') THEN try_cast(entity_id AS BIGINT) END AS requested_id,
       CASE WHEN json_type(document) != 'OBJECT' THEN 'malformed'
            WHEN is_waqi AND (document ->> '$.status') IS DISTINCT FROM 'ok' THEN 'refused'
            WHEN members > 0 THEN 'usable'
            ELSE 'empty' END AS outcome
FROM counted
