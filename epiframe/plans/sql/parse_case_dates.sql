-- Strictly parsed symptom, admission and death dates per version (texts of its earliest extract).
SELECT case_id, updated_at,
       CASE WHEN regexp_full_match(symptom_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(symptom_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(symptom_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(symptom_date, '%d/%m/%Y')::DATE END AS symptom_day,
       CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(admission_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(admission_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(admission_date, '%d/%m/%Y')::DATE END AS admission_day,
       CASE WHEN regexp_full_match(death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(death_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(death_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(death_date, '%d/%m/%Y')::DATE END AS death_day
FROM case_records
QUALIFY row_number() OVER (PARTITION BY case_id, updated_at ORDER BY extract_date) = 1
