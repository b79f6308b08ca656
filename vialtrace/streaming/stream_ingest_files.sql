-- uses: extract_fields, extracted_doses
SELECT file_name, count(*) FILTER (is_published IS NULL) AS rejected_lines,
       count(*) FILTER (is_published) AS published_count,
       count(*) FILTER (NOT is_published) AS quarantined_count,
       coalesce(bool_and(is_published), false) AS fast_forwarded
FROM (
    SELECT file_name,
           count(event_id) OVER (PARTITION BY file_name, event_id) = 1 AND patient_id IS NOT NULL
               AND trial_id IS NOT NULL AND scheduled_date IS NOT NULL AND actual_date IS NOT NULL
               AND protocol_deviation_flag IS NOT NULL AS is_published
    FROM extracted_doses
    UNION ALL
    SELECT file_name, NULL FROM extract_fields WHERE feed = 'dosing_events' AND NOT is_accepted
)
GROUP BY file_name
