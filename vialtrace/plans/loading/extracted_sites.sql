-- uses: extract_fields
SELECT fields[1] AS site_id, fields[2] AS trial_id, fields[3] AS country,
       try_cast(regexp_extract(fields[4], '^-?\d+$') AS INTEGER) AS enrollment_target,
       try_cast(regexp_extract(fields[5], '^-?\d+$') AS INTEGER) AS enrollment_actual,
       try_cast(regexp_extract(fields[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS enrollment_deadline,
       try_cast(regexp_extract(fields[7], '^\d{4}-\d\d-\d\d$') AS DATE) AS enrollment_start_date,
       batch_date, file_name, line_no
FROM extract_fields
WHERE feed = 'sites' AND is_accepted
