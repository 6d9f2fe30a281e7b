-- uses: measurement_pivot, opened_responses
SELECT m.* EXCLUDE (is_useful), r.city, r.country AS country_code, r.fetched_at
FROM measurement_pivot m JOIN opened_responses r ON r.seq = m.seq
WHERE is_useful
