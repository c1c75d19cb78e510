-- One row per version (case_id, updated_at) with the earliest extract that carried it.
SELECT case_id, updated_at, extract_date, sex, age, pregnancy, diabetes, copd, asthma, immunosuppression, hypertension, other_condition, cardiovascular, obesity, chronic_kidney, smoking, pneumonia, patient_type, test_result, state, municipality, symptom_date, admission_date, death_date
FROM case_records
QUALIFY row_number() OVER (PARTITION BY case_id, updated_at ORDER BY extract_date) = 1
