-- uses: payload_entries
SELECT seq, entry_index, poll_id, city, try_cast(entry ->> '$.uid' AS BIGINT) AS station_id,
       entry ->> '$.aqi' AS aqi_text,
       try_cast(entry ->> '$.lat' AS DOUBLE) AS latitude, try_cast(entry ->> '$.lon' AS DOUBLE) AS longitude,
       entry ->> '$.station.name' AS station_name
FROM payload_entries
WHERE kind = 'bounds' AND regexp_full_match(entry ->> '$.aqi', '-*[0-9]+')
