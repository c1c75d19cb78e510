-- Cases per feature, level and outcome class, in long form.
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
)
SELECT feature, level, patient_type, count(*)::BIGINT AS n
FROM (UNPIVOT (SELECT patient_type, sex, pregnancy, diabetes, copd, asthma, immunosuppression, hypertension, other_condition, cardiovascular, obesity, chronic_kidney, smoking FROM cohort) ON sex, pregnancy, diabetes, copd, asthma, immunosuppression, hypertension, other_condition, cardiovascular, obesity, chronic_kidney, smoking INTO NAME feature VALUE level)
GROUP BY feature, level, patient_type
