-- Daily and cumulative positive cases by symptom date, ten states with most positive cases.
WITH latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
),
positives AS (
    SELECT * FROM latest WHERE test_result = 'Positivo SARS-CoV-2'
),
events AS (
    SELECT state, CASE WHEN regexp_full_match(symptom_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(symptom_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(symptom_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(symptom_date, '%d/%m/%Y')::DATE END AS day FROM positives
),
dated AS (SELECT * FROM events WHERE day IS NOT NULL),
top AS (
    SELECT state FROM positives GROUP BY state ORDER BY count(*) DESC, state LIMIT 10
),
counts AS (
    SELECT state, day, count(*) AS n FROM dated WHERE state IN (SELECT state FROM top) GROUP BY state, day
),
days AS (SELECT DISTINCT day FROM counts),
grid AS (
    SELECT t.state, d.day, coalesce(c.n, 0)::BIGINT AS n
    FROM top t CROSS JOIN days d LEFT JOIN counts c ON c.state = t.state AND c.day = d.day
)
SELECT state, day, n, sum(n) OVER (PARTITION BY state ORDER BY day)::BIGINT AS cumulative FROM grid
