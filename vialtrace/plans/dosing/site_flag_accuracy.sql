-- uses: dose_verdicts
SELECT trial_id, site_id, count(*) AS doses, count(*) FILTER (source = 'both') AS both_signals,
       count(*) FILTER (source = 'date_window') AS date_only, count(*) FILTER (source = 'flag') AS flag_only,
       both_signals / nullif(count(*) FILTER (abs(delta_days) > 3), 0) AS reported_rate,
       flag_only / nullif(count(*) FILTER (abs(delta_days) <= 3), 0) AS overflag_rate
FROM dose_verdicts
WHERE is_current
GROUP BY trial_id, site_id
