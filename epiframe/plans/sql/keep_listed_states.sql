-- Positive cases of the listed states, once each.
WITH latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
),
positives AS (
    SELECT * FROM latest WHERE test_result = 'Positivo SARS-CoV-2'
)
SELECT case_id, state, symptom_date, death_date FROM positives
WHERE state IN ('CIUDAD DE ARVENA', 'VALLE DE TALORA', 'CIUDAD DE ARVENA', 'SIERRA MIRENZA')
