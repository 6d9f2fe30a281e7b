-- uses: anomaly_events_mart
WITH RECURSIVE anomalies AS (
    SELECT *, abs(city_lat) <= 90 AND abs(city_lon) <= 180 AS on_earth FROM anomaly_events_mart
), links AS (
    SELECT a.city, a.reading_date, b.city AS other_city, b.reading_date AS other_date, b.anomaly_aqi
    FROM anomalies a JOIN anomalies b ON b.reading_date BETWEEN a.reading_date - 1 AND a.reading_date + 1
    WHERE a.city = b.city OR (a.on_earth AND b.on_earth AND sin(radians(b.city_lat - a.city_lat) / 2) ** 2
        + cos(radians(a.city_lat)) * cos(radians(b.city_lat)) * sin(radians(b.city_lon - a.city_lon) / 2) ** 2
        <= sin(50 / 6371 / 2) ** 2)
), reached AS (
    SELECT city, reading_date, city AS member_city, reading_date AS member_date, anomaly_aqi FROM anomalies
    UNION
    SELECT r.city, r.reading_date, l.other_city, l.other_date, l.anomaly_aqi
    FROM reached r JOIN links l ON l.city = r.member_city AND l.reading_date = r.member_date
)
SELECT city, reading_date, min(member_date) AS event_start,
       first(member_city ORDER BY member_date, member_city) AS event_city, max(member_date) AS event_end,
       count(*) AS anomaly_count, count(DISTINCT member_city) AS city_count, max(anomaly_aqi) AS peak_aqi
FROM reached
GROUP BY city, reading_date
