-- Interpolated quartiles, whiskers within 1.5 IQR and outliers per group.
WITH latest AS (
    SELECT * FROM case_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_date) = 1
),
cohort AS (
    SELECT * FROM latest
    WHERE test_result = 'Positivo SARS-CoV-2'
      AND sex IS NOT NULL AND age IS NOT NULL AND pregnancy IS NOT NULL
      AND diabetes IS NOT NULL AND copd IS NOT NULL AND asthma IS NOT NULL
      AND immunosuppression IS NOT NULL AND hypertension IS NOT NULL
      AND other_condition IS NOT NULL AND cardiovascular IS NOT NULL AND obesity IS NOT NULL
      AND chronic_kidney IS NOT NULL AND smoking IS NOT NULL AND patient_type IS NOT NULL
),
grouped AS (
    SELECT 'ALL' AS group_name, age FROM cohort
    UNION ALL SELECT patient_type, age FROM cohort
),
q AS (
    SELECT group_name, count(*) AS n,
           quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
    FROM grouped GROUP BY group_name
)
SELECT q.group_name, q.n::BIGINT AS n, q.q1::DOUBLE AS q1, q.median::DOUBLE AS median, q.q3::DOUBLE AS q3,
       (q.q3 - q.q1)::DOUBLE AS iqr,
       min(g.age) FILTER (WHERE g.age >= q.q1 - 1.5 * (q.q3 - q.q1))::INTEGER AS lower_whisker,
       max(g.age) FILTER (WHERE g.age <= q.q3 + 1.5 * (q.q3 - q.q1))::INTEGER AS upper_whisker,
       count(*) FILTER (WHERE g.age < q.q1 - 1.5 * (q.q3 - q.q1) OR g.age > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN grouped g USING (group_name)
GROUP BY q.group_name, q.n, q.q1, q.median, q.q3
