-- Every site report, with the rules that the rows of its id fail in its batch.
-- uses: site_rule_checks
WITH reasons AS (
    SELECT batch_date, site_id, string_agg(rule.label, '; ' ORDER BY rule_no) AS reason
    FROM (SELECT batch_date, site_id, unnest(checks) AS rule, generate_subscripts(checks, 1) AS rule_no
          FROM site_rule_checks)
    WHERE rule.failed
    GROUP BY ALL
)
SELECT batch_date, site_id, trial_id, country, enrollment_target, enrollment_actual, enrollment_deadline,
       enrollment_start_date, if(site_id IS NULL, 'site_id is null', reason) AS failure_reason
FROM sites LEFT JOIN reasons USING (batch_date, site_id)
