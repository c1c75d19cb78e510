-- The ten states with the most positive cases.
WITH latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
),
positives AS (
    SELECT * FROM latest WHERE test_result = 'Positivo SARS-CoV-2'
)
SELECT row_number() OVER (ORDER BY count(*) DESC, state)::INTEGER AS rank, state, count(*)::BIGINT AS n
FROM positives GROUP BY state
ORDER BY rank LIMIT 10
