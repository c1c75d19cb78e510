-- Weekly cases, hospitalisations and deaths per state by week of symptom onset.
WITH latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
),
positives AS (
    SELECT * FROM latest WHERE test_result = 'Positivo SARS-CoV-2'
),
dated AS (SELECT *, CASE WHEN regexp_full_match(symptom_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(symptom_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(symptom_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(symptom_date, '%d/%m/%Y')::DATE END AS onset FROM positives)
SELECT state, date_trunc('week', onset)::DATE AS week_start, count(*)::BIGINT AS cases,
       count(*) FILTER (WHERE patient_type = 'HOSPITALIZADO')::BIGINT AS hospitalised, count(death_date)::BIGINT AS deaths
FROM dated WHERE onset IS NOT NULL GROUP BY ALL
