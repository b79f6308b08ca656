-- Every dose, with the rules that the rows of its id fail in its batch.
-- uses: dose_rule_checks
WITH reasons AS (
    SELECT batch_date, event_id, string_agg(rule.label, '; ' ORDER BY rule_no) AS reason
    FROM (SELECT batch_date, event_id, unnest(checks) AS rule, generate_subscripts(checks, 1) AS rule_no
          FROM dose_rule_checks)
    WHERE rule.failed
    GROUP BY ALL
)
SELECT batch_date, event_id, patient_id, trial_id, scheduled_date, actual_date, protocol_deviation_flag,
       if(event_id IS NULL, 'event_id is null', reason) AS failure_reason
FROM dosing_events LEFT JOIN reasons USING (batch_date, event_id)
