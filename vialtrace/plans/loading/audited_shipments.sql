-- Every shipment, whole, with the rules that the rows of its id fail in its batch.
-- uses: shipment_rule_checks
WITH reasons AS (
    SELECT batch_date, shipment_id, string_agg(rule.label, '; ' ORDER BY rule_no) AS reason
    FROM (SELECT batch_date, shipment_id, unnest(checks) AS rule, generate_subscripts(checks, 1) AS rule_no
          FROM shipment_rule_checks)
    WHERE rule.failed
    GROUP BY ALL
)
SELECT shipments.*, if(shipment_id IS NULL, 'shipment_id is null', reason) AS failure_reason
FROM shipments LEFT JOIN reasons USING (batch_date, shipment_id)
