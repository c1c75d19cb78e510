-- Per field: feed rows paired with the latest case row, pairs that differ, feed rows without a case.
WITH recs AS (
    SELECT fetch_id, unnest(records) AS r FROM api_pages
),
flat AS (
    SELECT fetch_id, r.recordid AS recordid, r.record_timestamp AS record_timestamp,
       r.fields.id_registro AS case_id,
       CASE WHEN regexp_full_match(r.fields.fecha_actualizacion, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(r.fields.fecha_actualizacion, '%Y-%m-%d')::DATE END AS update_date,
       r.fields.sexo AS sex,
       r.fields.edad AS age,
       r.fields.embarazo AS pregnancy,
       r.fields.diabetes AS diabetes,
       r.fields.epoc AS copd,
       r.fields.asma AS asthma,
       r.fields.inmusupr AS immunosuppression,
       r.fields.hipertension AS hypertension,
       r.fields.otra_com AS other_condition,
       r.fields.cardiovascular AS cardiovascular,
       r.fields.obesidad AS obesity,
       r.fields.renal_cronica AS chronic_kidney,
       r.fields.tabaquismo AS smoking,
       r.fields.neumonia AS pneumonia,
       r.fields.tipo_paciente AS patient_type,
       r.fields.resultado AS test_result,
       r.fields.entidad_res AS state,
       r.fields.fecha_sintomas AS symptom_date,
       r.fields.fecha_ingreso AS admission_date,
       r.fields.fecha_def AS death_date
    FROM recs
),
feed AS (SELECT DISTINCT ON (fetch_id, recordid) * FROM flat),
latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
)
SELECT 'sex' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.sex) IS DISTINCT FROM (l.sex))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'age' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.age) IS DISTINCT FROM (l.age))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'pregnancy' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.pregnancy) IS DISTINCT FROM (l.pregnancy))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'diabetes' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.diabetes) IS DISTINCT FROM (l.diabetes))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'copd' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.copd) IS DISTINCT FROM (l.copd))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'asthma' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.asthma) IS DISTINCT FROM (l.asthma))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'immunosuppression' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.immunosuppression) IS DISTINCT FROM (l.immunosuppression))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'hypertension' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.hypertension) IS DISTINCT FROM (l.hypertension))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'other_condition' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.other_condition) IS DISTINCT FROM (l.other_condition))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'cardiovascular' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.cardiovascular) IS DISTINCT FROM (l.cardiovascular))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'obesity' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.obesity) IS DISTINCT FROM (l.obesity))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'chronic_kidney' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.chronic_kidney) IS DISTINCT FROM (l.chronic_kidney))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'smoking' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.smoking) IS DISTINCT FROM (l.smoking))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'pneumonia' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.pneumonia) IS DISTINCT FROM (l.pneumonia))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'patient_type' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.patient_type) IS DISTINCT FROM (l.patient_type))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'test_result' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.test_result) IS DISTINCT FROM (l.test_result))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'state' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (f.state) IS DISTINCT FROM (l.state))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'symptom_date' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (CASE WHEN regexp_full_match(f.symptom_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f.symptom_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(f.symptom_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(f.symptom_date, '%d/%m/%Y')::DATE END) IS DISTINCT FROM (CASE WHEN regexp_full_match(l.symptom_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(l.symptom_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(l.symptom_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(l.symptom_date, '%d/%m/%Y')::DATE END))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'admission_date' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (CASE WHEN regexp_full_match(f.admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f.admission_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(f.admission_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(f.admission_date, '%d/%m/%Y')::DATE END) IS DISTINCT FROM (CASE WHEN regexp_full_match(l.admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(l.admission_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(l.admission_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(l.admission_date, '%d/%m/%Y')::DATE END))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
UNION ALL
SELECT 'death_date' AS field,
       count(l.case_id)::BIGINT AS compared,
       count(*) FILTER (WHERE l.case_id IS NOT NULL AND (CASE WHEN regexp_full_match(f.death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f.death_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(f.death_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(f.death_date, '%d/%m/%Y')::DATE END) IS DISTINCT FROM (CASE WHEN regexp_full_match(l.death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(l.death_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(l.death_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(l.death_date, '%d/%m/%Y')::DATE END))::BIGINT AS differing,
       count(*) FILTER (WHERE l.case_id IS NULL)::BIGINT AS unmatched
FROM feed f LEFT JOIN latest l ON l.case_id = f.case_id
