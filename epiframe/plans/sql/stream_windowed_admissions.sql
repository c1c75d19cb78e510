-- Distinct hospitalised versions per state and Monday-aligned week of updated_at, on-time rows only.
WITH on_time AS (
    SELECT DISTINCT case_id, updated_at, state FROM case_records
    WHERE extract_date <= (updated_at AT TIME ZONE 'UTC')::DATE + 14 AND patient_type = 'HOSPITALIZADO'
)
SELECT state, date_trunc('week', updated_at AT TIME ZONE 'UTC') AS window_start, count(*)::BIGINT AS hospitalised
FROM on_time GROUP BY ALL
