-- The datasets that the next load reads, numbered in reading order.
SELECT subject, dataset_id, row_number() OVER (ORDER BY is_new, place) AS turn
FROM (
    SELECT subject, dataset_id, false AS is_new, min(ledger_id) AS place
    FROM dataset_ledger WHERE status = 0 GROUP BY ALL
    UNION ALL
    SELECT subject, dataset_id, true, load_order FROM discover_datasets
)
WHERE dataset_id IN (SELECT dataset_id FROM dataset_fetches WHERE http_status = 200)
