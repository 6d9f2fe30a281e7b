-- The raw OpenAQ readings once the landed polls are loaded.
-- uses: raw_openaq, added_openaq_polls
SELECT * FROM raw_openaq UNION ALL BY NAME SELECT * FROM added_openaq_polls
