-- Cases per onset day as known on 15 December 2020, and how many to expect once late reports are in.
WITH known AS (
  SELECT * FROM case_records WHERE extract_date <= DATE '2020-12-15'
), latest AS (
  SELECT case_id, test_result, CASE WHEN regexp_full_match(symptom_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(symptom_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(symptom_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(symptom_date, '%d/%m/%Y')::DATE END AS onset
  FROM known QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date DESC) = 1
), first_report AS (
  SELECT case_id, min(extract_date) AS day FROM known WHERE test_result = 'Positivo SARS-CoV-2' GROUP BY case_id
), reported AS (
  SELECT onset, day - onset AS delay, DATE '2020-12-15' - onset AS age
  FROM latest JOIN first_report USING (case_id)
  WHERE test_result = 'Positivo SARS-CoV-2' AND day >= onset
), hazard AS (
  SELECT k, count(*) FILTER (delay = k) / count(*) AS h
  FROM (SELECT DISTINCT delay AS k FROM reported WHERE delay >= 1) JOIN reported ON delay <= k AND age >= k
  GROUP BY k
), days AS (
  SELECT onset, age, count(*) AS reported FROM reported GROUP BY onset, age
), complete AS (
  SELECT onset, reported, coalesce(product(1 - h), 1) AS completeness
  FROM days LEFT JOIN hazard ON k > age GROUP BY onset, reported
)
SELECT onset, reported, completeness, CASE WHEN completeness > 0 THEN reported / completeness END AS expected
FROM complete
