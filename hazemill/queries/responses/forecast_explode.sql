-- uses: opened_responses
WITH pollutants AS (
    SELECT seq, city, fetched_at,
           try_cast(payload ->> '$.city.geo[0]' AS DOUBLE) AS latitude,
           try_cast(payload ->> '$.city.geo[1]' AS DOUBLE) AS longitude,
           unnest(json_keys(payload, '$.forecast.daily')) AS pollutant,
           unnest(json_extract(payload, '$.forecast.daily.*')) AS listed
    FROM opened_responses
    WHERE outcome = 'usable' AND kind = 'city_feed'
), entries AS (
    SELECT *, unnest(range(CAST(json_array_length(listed) AS BIGINT))) AS place,
           unnest(json_extract(listed, '$[*]')) AS entry
    FROM pollutants
)
SELECT seq, pollutant, CAST(place AS INTEGER) AS entry_index, city,
       try_cast(regexp_extract(entry ->> '$.day', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS forecast_day,
       try_cast(entry ->> '$.avg' AS DOUBLE) AS avg_value,
       try_cast(entry ->> '$.min' AS DOUBLE) AS min_value,
       try_cast(entry ->> '$.max' AS DOUBLE) AS max_value,
       latitude, longitude, fetched_at
FROM entries
