-- uses: gold_cold_chain, gold_dosing_deviation, gold_enrollment_risk
WITH cases AS (
    SELECT 'cold_chain' AS detector, is_breach AS flagged, cold_chain_breach AS truth
    FROM shipment_labels LEFT JOIN gold_cold_chain USING (shipment_id)
    UNION ALL
    SELECT 'dosing_deviation', is_deviation, deviation
    FROM dosing_labels LEFT JOIN gold_dosing_deviation USING (event_id)
    UNION ALL
    SELECT 'enrollment_risk', status IN ('AT_RISK', 'MISSED'), at_risk
    FROM site_labels LEFT JOIN gold_enrollment_risk USING (site_id)
)
SELECT detector, count(*) FILTER (flagged AND truth) AS tp, count(*) FILTER (flagged AND NOT truth) AS fp,
       count(*) FILTER (NOT flagged AND truth) AS fn, count(*) FILTER (NOT flagged AND NOT truth) AS tn,
       count(*) FILTER (flagged IS NULL AND truth) AS unjudged_positives,
       tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS "precision"
FROM unnest(['cold_chain', 'dosing_deviation', 'enrollment_risk']) AS detectors(detector)
LEFT JOIN cases USING (detector)
GROUP BY detector
