-- Each dose with the outcome of every audit rule, in rule order.
SELECT *, [
    {label: 'expect_column_values_to_not_be_null(event_id)', failed: event_id IS NULL},
    {label: 'expect_column_values_to_not_be_null(patient_id)', failed: patient_id IS NULL},
    {label: 'expect_column_values_to_not_be_null(trial_id)', failed: trial_id IS NULL},
    {label: 'expect_column_values_to_not_be_null(scheduled_date)', failed: scheduled_date IS NULL},
    {label: 'expect_column_values_to_not_be_null(actual_date)', failed: actual_date IS NULL},
    {label: 'expect_column_values_to_not_be_null(protocol_deviation_flag)',
     failed: protocol_deviation_flag IS NULL},
    {label: 'expect_column_values_to_be_unique(event_id)',
     failed: count(event_id) OVER (PARTITION BY batch_date, event_id) > 1}
] AS checks
FROM dosing_events
