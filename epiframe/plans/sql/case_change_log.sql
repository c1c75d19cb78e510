-- Columns in which a version differs from the case's previous one; dates compare as dates.
WITH version AS (
  SELECT * FROM case_records
  QUALIFY row_number() OVER (PARTITION BY case_id, updated_at ORDER BY extract_date DESC) = 1
), plain AS (
  SELECT case_id, updated_at,
  sex,
  age::VARCHAR AS age,
  pregnancy,
  diabetes,
  copd,
  asthma,
  immunosuppression,
  hypertension,
  other_condition,
  cardiovascular,
  obesity,
  chronic_kidney,
  smoking,
  pneumonia,
  patient_type,
  test_result,
  state,
  municipality,
  coalesce((CASE WHEN regexp_full_match(symptom_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(symptom_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(symptom_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(symptom_date, '%d/%m/%Y')::DATE END)::VARCHAR, symptom_date) AS symptom_date,
  coalesce((CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(admission_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(admission_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(admission_date, '%d/%m/%Y')::DATE END)::VARCHAR, admission_date) AS admission_date,
  coalesce((CASE WHEN regexp_full_match(death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(death_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(death_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(death_date, '%d/%m/%Y')::DATE END)::VARCHAR, death_date) AS death_date
  FROM version
), long AS (
  SELECT * FROM plain UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (case_id, updated_at))))
), followed AS (
  SELECT *, lag(updated_at) OVER w AS previous_at, lag(new_value) OVER w AS old_value
  FROM long WINDOW w AS (PARTITION BY case_id, column_name ORDER BY updated_at)
)
SELECT case_id, updated_at, column_name, previous_at, old_value, new_value
FROM followed WHERE previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
