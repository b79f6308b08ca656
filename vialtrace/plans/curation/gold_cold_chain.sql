-- uses: shipment_verdicts
SELECT shipment_id, trial_id, is_breach, breach_duration_minutes, max_excursion_c, severity, breach_start,
       breach_end
FROM shipment_verdicts
WHERE is_current
