-- Each shipment with the outcome of every audit rule, in rule order.
SELECT *, [
    {label: 'expect_column_values_to_not_be_null(shipment_id)', failed: shipment_id IS NULL},
    {label: 'expect_column_values_to_not_be_null(trial_id)', failed: trial_id IS NULL},
    {label: 'expect_column_values_to_not_be_null(origin_site)', failed: origin_site IS NULL},
    {label: 'expect_column_values_to_not_be_null(destination_site)', failed: destination_site IS NULL},
    {label: 'expect_column_values_to_not_be_null(carrier)', failed: carrier IS NULL},
    {label: 'expect_column_values_to_not_be_null(ship_timestamp)', failed: ship_timestamp IS NULL},
    {label: 'expect_column_values_to_not_be_null(expected_arrival)', failed: expected_arrival IS NULL},
    {label: 'expect_column_values_to_not_be_null(actual_arrival)', failed: actual_arrival IS NULL},
    {label: 'expect_column_values_to_be_unique(shipment_id)',
     failed: count(shipment_id) OVER (PARTITION BY batch_date, shipment_id) > 1},
    {label: 'expect_column_values_to_be_in_set(carrier)',
     failed: carrier NOT IN
         ('Aerolume', 'Brisko Freight', 'Coldwyn', 'Dovrane Express', 'Elkmoor', 'Fjellpost Medical')},
    {label: 'expect_column_values_to_be_in_set(has_implausible_reading)',
     failed: list_bool_or([isnan(entry.temp_c) OR abs(entry.temp_c) > 50 FOR entry IN temperature_log])},
    {label: 'expect_column_pair_values_a_to_be_greater_than_b', failed: actual_arrival <= ship_timestamp}
] AS checks
FROM shipments
