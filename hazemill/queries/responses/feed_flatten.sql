-- uses: opened_responses
SELECT seq, poll_id, kind, city, coalesce(payload ->> '$.city.name', '') AS station_name,
       CASE WHEN kind = 'station_feed' THEN requested_id
            ELSE try_cast(coalesce(payload ->> '$.idx', '0') AS BIGINT) END AS station_id,
       try_cast(regexp_extract(payload ->> '$.aqi', '^-?[0-9]{1,9}$') AS INTEGER) AS aqi,
       coalesce(payload ->> '$.dominentpol', '') AS dominant_pollutant,
       try_cast(payload ->> '$.iaqi.pm25.v' AS DOUBLE) AS pm25,
       try_cast(payload ->> '$.iaqi.pm10.v' AS DOUBLE) AS pm10,
       try_cast(payload ->> '$.iaqi.no2.v' AS DOUBLE) AS no2,
       try_cast(payload ->> '$.iaqi.o3.v' AS DOUBLE) AS o3,
       try_cast(payload ->> '$.iaqi.co.v' AS DOUBLE) AS co,
       try_cast(payload ->> '$.iaqi.so2.v' AS DOUBLE) AS so2,
       try_cast(payload ->> '$.iaqi.t.v' AS DOUBLE) AS temperature,
       try_cast(payload ->> '$.iaqi.h.v' AS DOUBLE) AS humidity,
       try_cast(payload ->> '$.city.geo[0]' AS DOUBLE) AS latitude,
       try_cast(payload ->> '$.city.geo[1]' AS DOUBLE) AS longitude,
       CASE WHEN (payload ->> '$.time.iso') != ''
           THEN timezone('UTC', try_cast(payload ->> '$.time.iso' AS TIMESTAMPTZ))
            ELSE fetched_at END AS reading_time,
       fetched_at
FROM opened_responses
WHERE outcome = 'usable' AND kind IN ('station_feed', 'city_feed')
