-- Each site report with the outcome of every audit rule, in rule order.
SELECT *, [
    {label: 'expect_column_values_to_not_be_null(site_id)', failed: site_id IS NULL},
    {label: 'expect_column_values_to_not_be_null(trial_id)', failed: trial_id IS NULL},
    {label: 'expect_column_values_to_not_be_null(country)', failed: country IS NULL},
    {label: 'expect_column_values_to_not_be_null(enrollment_deadline)', failed: enrollment_deadline IS NULL},
    {label: 'expect_column_values_to_not_be_null(enrollment_start_date)',
     failed: enrollment_start_date IS NULL},
    {label: 'expect_column_values_to_be_unique(site_id)',
     failed: count(site_id) OVER (PARTITION BY batch_date, site_id) > 1},
    {label: 'expect_column_values_to_be_between(enrollment_actual)', failed: enrollment_actual < 0},
    {label: 'expect_column_values_to_be_between(enrollment_target)', failed: enrollment_target < 1},
    {label: 'expect_column_pair_values_a_to_be_greater_than_b',
     failed: enrollment_deadline <= enrollment_start_date}
] AS checks
FROM sites
