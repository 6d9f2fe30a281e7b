-- uses: station_directory, station_distances
WITH RECURSIVE links AS (
    SELECT * FROM station_distances WHERE distance_km <= 0.1
), reached AS (
    SELECT data_source, station_id, data_source AS member_source, station_id AS member_id FROM station_directory
    UNION
    SELECT r.data_source, r.station_id, l.other_source, l.other_id
    FROM reached r JOIN links l ON l.data_source = r.member_source AND l.station_id = r.member_id
)
SELECT data_source, station_id, min(member_source) AS site_source,
       first(member_id ORDER BY member_source, member_id) AS site_station_id, count(*) AS site_size,
       count(DISTINCT member_source) = 2 AS has_both_sources
FROM reached
GROUP BY data_source, station_id
