-- uses: dose_verdicts
SELECT event_id, patient_id, trial_id, is_deviation, delta_days, severity, source
FROM dose_verdicts
WHERE is_current
