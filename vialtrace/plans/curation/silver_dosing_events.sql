-- uses: dose_verdicts
SELECT event_id, batch_date, patient_id, site_id, trial_id, scheduled_date, actual_date,
       protocol_deviation_flag, versions
FROM dose_verdicts
WHERE is_current
