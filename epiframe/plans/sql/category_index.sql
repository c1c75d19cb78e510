-- Levels of each categorical predictor indexed by descending frequency, ties by level.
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
long AS (
    UNPIVOT (SELECT case_id, sex, pregnancy, diabetes, copd, asthma, immunosuppression, hypertension, other_condition, cardiovascular, obesity, chronic_kidney, smoking FROM cohort) ON sex, pregnancy, diabetes, copd, asthma, immunosuppression, hypertension, other_condition, cardiovascular, obesity, chronic_kidney, smoking INTO NAME column_name VALUE level
),
levels AS (
    SELECT column_name, level, count(*) AS n,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level COLLATE "binary") - 1)::INTEGER AS level_index
    FROM long GROUP BY column_name, level
),
column_order AS (
    SELECT * FROM (VALUES ('sex', 0), ('pregnancy', 1), ('diabetes', 2), ('copd', 3), ('asthma', 4),
        ('immunosuppression', 5), ('hypertension', 6), ('other_condition', 7), ('cardiovascular', 8),
        ('obesity', 9), ('chronic_kidney', 10), ('smoking', 11)) t(column_name, ord)
),
slots AS (
    SELECT (row_number() OVER (ORDER BY o.ord, l.level_index) - 1)::INTEGER AS slot, l.column_name, l.level
    FROM levels l JOIN column_order o USING (column_name)
    WHERE l.level_index < (SELECT max(level_index) FROM levels m WHERE m.column_name = l.column_name)
    UNION ALL
    SELECT NULL, 'age', NULL
),
layout AS (
    SELECT coalesce(slot, (SELECT count(*) FROM slots) - 1)::INTEGER AS slot, column_name, level FROM slots
)
SELECT column_name, level, n::BIGINT AS n, level_index FROM levels
