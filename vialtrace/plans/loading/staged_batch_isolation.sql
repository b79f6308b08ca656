-- uses: publish_sites
SELECT batch_date, is_pending,
       count(*) FILTER (failure_reason IS NULL AND NOT is_pending) AS main_rows,
       CASE WHEN is_pending THEN count(*) END AS branch_rows,
       CASE WHEN is_pending THEN count(DISTINCT site_id) END AS branch_ids
FROM (SELECT *, dense_rank() OVER (ORDER BY batch_date DESC) <= 2 AS is_pending FROM publish_sites)
GROUP BY batch_date, is_pending
