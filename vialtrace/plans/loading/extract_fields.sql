-- Each line that isn't skipped, cut into its fields, with quotes removed and empty fields null.
WITH feeds(feed, header) AS (
    VALUES ('sites', 'site_id,trial_id,country,enrollment_target,enrollment_actual,enrollment_deadline,'
                     || 'enrollment_start_date'),
           ('shipments', 'shipment_id,trial_id,origin_site,destination_site,carrier,ship_timestamp,'
                         || 'expected_arrival,actual_arrival,temperature_log,required_temp_range'),
           ('dosing_events', 'event_id,patient_id,trial_id,scheduled_date,actual_date,protocol_deviation_flag')
)
SELECT feed, batch_date, file_name, line_no, line_text,
       [nullif(if(field LIKE ',"%', replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"'),
                  field[2:]), '')
        FOR field IN regexp_extract_all(',' || line_text, ',(?:"(?:[^"]|"")*"?)?[^,]*')] AS fields,
       len(fields) = len(string_split(header, ',')) AS is_accepted
FROM extract_lines JOIN feeds USING (feed)
WHERE line_text NOT IN ('', header)
