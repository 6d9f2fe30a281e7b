-- uses: unify_sources
SELECT * EXCLUDE (data_source) FROM unify_sources WHERE data_source = 'waqi'
