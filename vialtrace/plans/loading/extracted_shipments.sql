-- uses: extract_fields
SELECT fields[1] AS shipment_id, fields[2] AS trial_id, fields[3] AS origin_site,
       fields[4] AS destination_site, fields[5] AS carrier,
       try_cast(fields[6] AS TIMESTAMPTZ) AS ship_timestamp,
       try_cast(fields[7] AS TIMESTAMPTZ) AS expected_arrival,
       try_cast(fields[8] AS TIMESTAMPTZ) AS actual_arrival,
       from_json(try_cast(fields[9] AS JSON), '[{"timestamp": "TIMESTAMPTZ", "temp_c": "DOUBLE"}]')
           AS temperature_log,
       from_json(try_cast(fields[10] AS JSON), '["DOUBLE"]') AS required_temp_range,
       batch_date, file_name, line_no
FROM extract_fields
WHERE feed = 'shipments' AND is_accepted
