-- Hospitalisation rate among cases flagged exactly 'SI', per condition.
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
long AS (
    UNPIVOT (SELECT patient_type, pregnancy, diabetes, copd, asthma, immunosuppression, hypertension, other_condition, cardiovascular, obesity, chronic_kidney, smoking FROM cohort) ON pregnancy, diabetes, copd, asthma, immunosuppression, hypertension, other_condition, cardiovascular, obesity, chronic_kidney, smoking INTO NAME condition VALUE flag
),
conditions AS (
    SELECT unnest(['pregnancy', 'diabetes', 'copd', 'asthma', 'immunosuppression', 'hypertension',
                   'other_condition', 'cardiovascular', 'obesity', 'chronic_kidney', 'smoking']) AS condition
)
SELECT c.condition,
       count(l.flag)::BIGINT AS n_exposed,
       count(*) FILTER (WHERE l.patient_type = 'HOSPITALIZADO')::BIGINT AS n_outcome,
       count(*) FILTER (WHERE l.patient_type = 'HOSPITALIZADO') / nullif(count(l.flag), 0) AS rate
FROM conditions c LEFT JOIN long l ON l.condition = c.condition AND l.flag = 'SI'
GROUP BY c.condition
ORDER BY rate DESC NULLS LAST, c.condition
