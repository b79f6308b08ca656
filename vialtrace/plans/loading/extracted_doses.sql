-- uses: extract_fields
SELECT fields[1] AS event_id, fields[2] AS patient_id, fields[3] AS trial_id,
       try_cast(regexp_extract(fields[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS scheduled_date,
       try_cast(regexp_extract(fields[5], '^\d{4}-\d\d-\d\d$') AS DATE) AS actual_date,
       CASE lower(fields[6]) WHEN 'true' THEN true WHEN 'false' THEN false END AS protocol_deviation_flag,
       batch_date, file_name, line_no
FROM extract_fields
WHERE feed = 'dosing_events' AND is_accepted
