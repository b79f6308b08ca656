-- uses: gold_enrollment_risk, shipment_verdicts, dose_verdicts
WITH deliveries AS (
    SELECT destination_site AS site_id, trial_id, list(coalesce(severity, 'none')) AS shipment_grades
    FROM shipment_verdicts WHERE is_current GROUP BY ALL
), dosing AS (
    SELECT site_id, trial_id, list(severity) AS dose_grades FROM dose_verdicts WHERE is_current GROUP BY ALL
), lines AS (
    SELECT site_id, trial_id, status, risk_score, coalesce(len(shipment_grades), 0) AS shipments,
           coalesce(len([grade FOR grade IN shipment_grades IF grade <> 'none']), 0) AS breaches,
           coalesce(len(dose_grades), 0) AS doses,
           coalesce(len([grade FOR grade IN dose_grades IF grade <> 'none']), 0) AS deviations,
           if(status IN ('AT_RISK', 'MISSED'), 1, 0) + if(list_contains(shipment_grades, 'critical'), 1, 0)
               + if(list_contains(dose_grades, 'critical'), 1, 0) AS signals
    FROM gold_enrollment_risk
    LEFT JOIN deliveries USING (site_id, trial_id)
    LEFT JOIN dosing USING (site_id, trial_id)
)
SELECT *, (row_number() OVER worst_first)::INTEGER AS trial_rank
FROM lines
WINDOW worst_first AS (PARTITION BY trial_id ORDER BY signals DESC, breaches + deviations DESC, site_id)
