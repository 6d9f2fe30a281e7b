-- uses: payload_entries
SELECT seq, entry_index, poll_id, city, country, try_cast(entry ->> '$.id' AS BIGINT) AS location_id,
       coalesce(entry ->> '$.name', '') AS station_name,
       try_cast(entry ->> '$.coordinates.latitude' AS DOUBLE) AS latitude,
       try_cast(entry ->> '$.coordinates.longitude' AS DOUBLE) AS longitude
FROM payload_entries
WHERE kind = 'locations'
