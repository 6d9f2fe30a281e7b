-- uses: unify_sources
SELECT * FROM unify_sources WHERE data_source = 'openaq'
