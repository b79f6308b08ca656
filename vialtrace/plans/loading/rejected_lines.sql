-- uses: extract_fields
SELECT feed, 'batch-' || batch_date AS branch_name, file_name, line_text AS rejected_line
FROM extract_fields
WHERE NOT is_accepted
