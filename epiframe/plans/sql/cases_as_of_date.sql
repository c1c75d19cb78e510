-- Current case table as it stood after extract day 2020-10-01.
SELECT case_id, updated_at, sex, age, pregnancy, diabetes, copd, asthma, immunosuppression, hypertension, other_condition, cardiovascular, obesity, chronic_kidney, smoking, pneumonia, patient_type, test_result, state, municipality, symptom_date, admission_date, death_date
FROM case_records
WHERE extract_date <= DATE '2020-10-01'
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
