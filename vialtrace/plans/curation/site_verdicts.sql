-- Every published site report, judged as of its own batch and each month's end up to January 2026.
-- uses: publish_sites
WITH reports AS (
    SELECT *, batch_date = max(batch_date) OVER (PARTITION BY site_id) AS is_current,
           enrollment_actual >= enrollment_target AS is_complete
    FROM publish_sites
    WHERE failure_reason IS NULL
), dated AS (
    SELECT *, unnest(list_distinct(
        [batch_date] || [last_day(DATE '2025-01-01' + to_months(n::INTEGER)) FOR n IN range(13)])) AS as_of
    FROM reports
)
SELECT *,
       CASE WHEN NOT is_complete AND as_of > enrollment_start_date
            THEN enrollment_actual / (as_of - enrollment_start_date)
            WHEN is_complete IS NOT NULL THEN 0 END AS pace_per_day,
       (CASE WHEN is_complete THEN 0 WHEN NOT is_complete THEN greatest(enrollment_deadline - as_of, 0) END)
           ::INTEGER AS days_remaining,
       enrollment_actual + pace_per_day * days_remaining AS projected_final,
       CASE WHEN is_complete IS NULL THEN NULL WHEN is_complete THEN 'COMPLETE'
            WHEN as_of >= enrollment_deadline THEN 'MISSED'
            WHEN projected_final < enrollment_target THEN 'AT_RISK' ELSE 'ON_TRACK' END AS status,
       CASE WHEN status IN ('MISSED', 'AT_RISK')
            THEN (enrollment_target - projected_final) / enrollment_target
            WHEN status IS NOT NULL THEN 0 END AS risk_score
FROM dated
