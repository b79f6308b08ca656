WITH checked AS (
    SELECT reading_id, count(*) OVER (PARTITION BY reading_id) AS row_count, [
        {label: 'expect_column_values_to_not_be_null(shipment_id)', failed: shipment_id IS NULL},
        {label: 'expect_column_values_to_not_be_null(measured_at)', failed: measured_at IS NULL},
        {label: 'expect_column_values_to_be_unique(reading_id)', failed: row_count > 1},
        {label: 'expect_column_values_to_be_between(temp_c)', failed: isnan(temp_c) OR abs(temp_c) > 50},
        {label: 'expect_column_pair_values_a_to_be_greater_than_b', failed: received_at <= measured_at}
    ] AS checks
    FROM tracker_readings
)
SELECT reading_id::VARCHAR AS record_id, row_count,
       string_agg(rule.label, '; ' ORDER BY rule_no) AS failure_reason
FROM (SELECT *, unnest(checks) AS rule, generate_subscripts(checks, 1) AS rule_no FROM checked)
WHERE rule.failed
GROUP BY reading_id, row_count
