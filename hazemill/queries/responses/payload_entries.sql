-- One row per element of each usable array payload.
-- uses: opened_responses
SELECT seq, poll_id, kind, city, country, requested_id, fetched_at,
       CAST(unnest(range(CAST(members AS BIGINT))) AS INTEGER) AS entry_index,
       unnest(json_extract(payload, '$[*]')) AS entry
FROM opened_responses
WHERE outcome = 'usable' AND kind IN ('bounds', 'locations', 'latest')
