-- uses: silver_sites, silver_dosing_events
SELECT site_id, trial_id, silver_sites.batch_date AS report_date, enrollment_actual,
       count(DISTINCT patient_id) FILTER (actual_date <= silver_sites.batch_date) AS dosed_patients,
       count(DISTINCT patient_id) FILTER (actual_date < enrollment_start_date) AS dosed_before_opening
FROM silver_sites JOIN silver_dosing_events USING (site_id, trial_id)
GROUP BY ALL
HAVING dosed_patients > enrollment_actual OR dosed_before_opening > 0
