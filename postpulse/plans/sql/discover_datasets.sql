-- The listed datasets that the ledger lacks, numbered by first appearance.
WITH runs AS (
    SELECT subject, listing_id, unnest(runs) ->> 'defaultDatasetId' AS dataset_id,
        generate_subscripts(runs, 1) AS place
    FROM (SELECT *, json_extract(document, '$.data.items[*]') AS runs FROM run_listings JOIN sound_json ON text = body)
)
SELECT subject, dataset_id,
    row_number() OVER (PARTITION BY subject ORDER BY min([listing_id, place])) AS load_order, 0 AS status
FROM runs ANTI JOIN dataset_ledger USING (subject, dataset_id)
WHERE dataset_id IS NOT NULL
GROUP BY subject, dataset_id
