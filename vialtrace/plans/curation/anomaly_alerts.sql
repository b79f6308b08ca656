-- uses: shipment_verdicts, dose_verdicts, site_verdicts
SELECT detector, record_id, verdict, arg_min(trial_id, batch_date) AS trial_id, min(batch_date) AS raised_on,
       bool_or(is_current) AS still_active
FROM (
    SELECT 'cold_chain' AS detector, shipment_id AS record_id, severity AS verdict, trial_id, batch_date,
           is_current
    FROM shipment_verdicts
    UNION ALL
    SELECT 'dosing_deviation', event_id, severity, trial_id, batch_date, is_current FROM dose_verdicts
    UNION ALL
    SELECT 'enrollment_risk', site_id, status, trial_id, batch_date, is_current
    FROM site_verdicts
    WHERE as_of = batch_date
)
WHERE verdict IN ('medium', 'high', 'critical', 'AT_RISK', 'MISSED')
GROUP BY detector, record_id, verdict
