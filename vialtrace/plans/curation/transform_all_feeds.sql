-- uses: gold_cold_chain, gold_dosing_deviation, gold_enrollment_risk
SELECT detector, trial_id, coalesce(grade, 'unknown') AS verdict, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY detector, trial_id) AS share
FROM (SELECT 'cold_chain' AS detector, trial_id, severity AS grade FROM gold_cold_chain
      UNION ALL SELECT 'dosing_deviation', trial_id, severity FROM gold_dosing_deviation
      UNION ALL SELECT 'enrollment_risk', trial_id, status FROM gold_enrollment_risk)
GROUP BY detector, trial_id, grade
