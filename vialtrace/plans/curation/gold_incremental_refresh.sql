-- uses: shipment_verdicts
SELECT shipment_id,
       CASE WHEN versions = 1 THEN 'inserted' WHEN old_severity IS DISTINCT FROM severity THEN 'regraded'
            ELSE 'same_grade' END AS outcome,
       old_severity, severity AS new_severity, breach_duration_minutes
FROM (SELECT *, lag(severity) OVER (PARTITION BY shipment_id ORDER BY batch_date) AS old_severity
      FROM shipment_verdicts)
WHERE batch_date = (SELECT max(batch_date) FROM shipments)
