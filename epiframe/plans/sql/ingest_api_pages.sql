-- Feed records flattened to case rows under the case table's names, once per (fetch_id, recordid).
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
)
SELECT DISTINCT ON (fetch_id, recordid) * FROM flat
