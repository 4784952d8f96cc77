-- The pending datasets, with what each is waiting for.
SELECT subject, dataset_id, min(ledger_id) AS ledger_id,
    CASE WHEN fetched_at IS NULL THEN 'download' WHEN http_status = 200 THEN 'load' ELSE 'retry' END AS waiting_for,
    http_status, count(DISTINCT item_pos) AS items
FROM dataset_ledger
LEFT JOIN dataset_fetches USING (dataset_id)
LEFT JOIN scraped_posts USING (subject, dataset_id)
WHERE status = 0
GROUP BY ALL
