-- uses: payload_entries
WITH sensors AS (
    SELECT *, CASE WHEN json_type(entry, '$.datetime') = 'VARCHAR' THEN entry ->> '$.datetime'
                   ELSE entry ->> '$.datetime.utc' END AS time_text
    FROM payload_entries
    WHERE kind = 'latest'
)
SELECT seq, entry_index, requested_id AS location_id,
       coalesce(lower(entry ->> '$.parameter.name'), '') AS parameter_name,
       try_cast(entry ->> '$.value' AS DOUBLE) AS sensor_value,
       coalesce(time_text, '') != '' AS has_time,
       timezone('UTC', try_cast(time_text AS TIMESTAMPTZ)) AS measured_at
FROM sensors
