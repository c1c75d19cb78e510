-- Cases, hospitalisations and deaths per ten-year age band.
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
)
SELECT (10 * floor(age / 10))::INTEGER AS band_start, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE patient_type = 'HOSPITALIZADO')::BIGINT AS n_hospitalised,
       count(*) FILTER (WHERE patient_type = 'HOSPITALIZADO') / count(*) AS hosp_rate,
       count(death_date)::BIGINT AS n_deaths,
       count(*) / sum(count(*)) OVER () AS share
FROM cohort GROUP BY 1
