-- The ledger after a load, without the ids of the inserted entries.
SELECT ledger_id AS old_ledger_id, subject, dataset_id, if(status = 0 AND http_status = 200, 1, status) AS status
FROM (FROM dataset_ledger UNION ALL BY NAME FROM discover_datasets)
LEFT JOIN dataset_fetches USING (dataset_id)
