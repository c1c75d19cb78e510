-- Positive cases per state and readable symptom day, over the newest version of each case.
WITH latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
),
dated AS (
    SELECT state,
           CASE WHEN regexp_full_match(symptom_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(symptom_date, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(symptom_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(symptom_date, '%d/%m/%Y')::DATE END AS day
    FROM latest WHERE test_result = 'Positivo SARS-CoV-2'
)
SELECT state, day, count(*)::BIGINT AS n FROM dated WHERE day IS NOT NULL GROUP BY state, day
