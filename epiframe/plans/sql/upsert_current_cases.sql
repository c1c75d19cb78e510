-- One row per case: newest version, extract span and number of versions.
WITH latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
),
span AS (
    SELECT case_id, min(extract_date) AS first_extract, max(extract_date) AS last_extract,
           count(DISTINCT updated_at)::INTEGER AS versions
    FROM case_records GROUP BY case_id
)
SELECT l.case_id, l.updated_at, l.sex, l.age, l.pregnancy, l.diabetes, l.copd, l.asthma, l.immunosuppression,
       l.hypertension, l.other_condition, l.cardiovascular, l.obesity, l.chronic_kidney, l.smoking, l.pneumonia,
       l.patient_type, l.test_result, l.state, l.municipality, l.symptom_date, l.admission_date, l.death_date,
       s.first_extract, s.last_extract, s.versions
FROM latest l JOIN span s USING (case_id)
