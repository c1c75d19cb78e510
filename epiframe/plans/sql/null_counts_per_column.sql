-- Nulls per column of the raw case rows.
UNPIVOT (
    SELECT count(*) - count(case_id) AS case_id, count(*) - count(extract_date) AS extract_date,
           count(*) - count(updated_at) AS updated_at, count(*) - count(sex) AS sex, count(*) - count(age) AS age,
           count(*) - count(pregnancy) AS pregnancy, count(*) - count(diabetes) AS diabetes,
           count(*) - count(copd) AS copd, count(*) - count(asthma) AS asthma,
           count(*) - count(immunosuppression) AS immunosuppression, count(*) - count(hypertension) AS hypertension,
           count(*) - count(other_condition) AS other_condition, count(*) - count(cardiovascular) AS cardiovascular,
           count(*) - count(obesity) AS obesity, count(*) - count(chronic_kidney) AS chronic_kidney,
           count(*) - count(smoking) AS smoking, count(*) - count(pneumonia) AS pneumonia,
           count(*) - count(patient_type) AS patient_type, count(*) - count(test_result) AS test_result,
           count(*) - count(state) AS state, count(*) - count(municipality) AS municipality,
           count(*) - count(symptom_date) AS symptom_date, count(*) - count(admission_date) AS admission_date,
           count(*) - count(death_date) AS death_date
    FROM case_records
) ON COLUMNS(*) INTO NAME column_name VALUE nulls
