-- Ten equal-width bins of age per group over the group's own range.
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
stats AS (
    SELECT group_name, min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi, count(*) AS total FROM grouped GROUP BY group_name
),
binned AS (
    SELECT g.group_name,
           CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((g.age - s.lo) * 10 / (s.hi - s.lo)), 9) END::INTEGER AS bin,
           count(*) AS n
    FROM grouped g JOIN stats s USING (group_name) GROUP BY ALL
)
SELECT s.group_name, b.bin::INTEGER AS bin,
       s.lo + b.bin * ((s.hi - s.lo) / 10) AS lower,
       CASE WHEN b.bin = 9 THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 10) END AS upper,
       coalesce(x.n, 0)::BIGINT AS n,
       CASE WHEN s.hi > s.lo THEN coalesce(x.n, 0) / (s.total * ((s.hi - s.lo) / 10)) END AS density
FROM stats s CROSS JOIN range(10) b(bin)
LEFT JOIN binned x ON x.group_name = s.group_name AND x.bin = b.bin
