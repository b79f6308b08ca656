-- uses: audited_records
WITH held AS (
    SELECT feed, record_id, count(*) AS quarantined_rows, min(batch_date) AS first_quarantined,
           max(batch_date) AS last_quarantined
    FROM audited_records
    WHERE NOT is_published AND record_id IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT held.*, min(batch_date) FILTER (batch_date > last_quarantined) AS resolved_on,
           count(batch_date) AS publications
    FROM held LEFT JOIN (SELECT * FROM audited_records WHERE is_published) USING (feed, record_id)
    GROUP BY ALL
)
SELECT followed.* EXCLUDE (publications),
       CASE WHEN publications = 0 THEN 'missing' WHEN resolved_on IS NULL THEN 'stale' ELSE 'resolved' END
           AS state,
       (coalesce(resolved_on, latest_batch) - last_quarantined)::INTEGER AS days_open
FROM followed
JOIN (SELECT feed, max(batch_date) AS latest_batch FROM audited_records GROUP BY feed) USING (feed)
