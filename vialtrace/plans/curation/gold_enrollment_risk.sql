-- uses: site_verdicts
SELECT site_id, trial_id, status, pace_per_day, projected_final, days_remaining, risk_score
FROM site_verdicts
WHERE is_current AND as_of = DATE '2025-12-31'
