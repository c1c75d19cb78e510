-- Class weights: r for hospitalised cases, 1 - r for the others, r the ambulatory share.
WITH latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
),
cohort AS (
    SELECT * FROM latest
    WHERE test_result = 'Positivo SARS-CoV-2'
      AND sex IS NOT NULL AND age IS NOT NULL AND pregnancy IS NOT NULL
      AND diabetes IS NOT NULL AND copd IS NOT NULL AND asthma IS NOT NULL
      AND immunosuppression IS NOT NULL AND hypertension IS NOT NULL
      AND other_condition IS NOT NULL AND cardiovascular IS NOT NULL AND obesity IS NOT NULL
      AND chronic_kidney IS NOT NULL AND smoking IS NOT NULL AND patient_type IS NOT NULL
),
ratio AS (
    SELECT count(*) FILTER (WHERE patient_type = 'AMBULATORIO')
           / count(*) FILTER (WHERE patient_type IN ('AMBULATORIO', 'HOSPITALIZADO')) AS r
    FROM cohort
)
SELECT case_id, CASE WHEN patient_type = 'HOSPITALIZADO' THEN 1.0 ELSE 0.0 END AS label,
       CASE WHEN patient_type = 'HOSPITALIZADO' THEN r ELSE 1 - r END AS weight
FROM cohort, ratio
