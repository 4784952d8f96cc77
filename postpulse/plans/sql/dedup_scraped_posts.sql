-- The first sighting of each post, with its numbers of sightings and datasets.
SELECT subject, tweet_id, dataset_id, item_pos, tweet, likes,
    count(*) OVER post AS sightings, count(DISTINCT dataset_id) OVER post AS datasets
FROM distinct_scraped_items
LEFT JOIN (SELECT subject, dataset_id, min(ledger_id) AS ledger_id FROM dataset_ledger GROUP BY ALL)
    USING (subject, dataset_id)
WHERE accepted
WINDOW post AS (PARTITION BY subject, tweet_id)
QUALIFY row_number() OVER (post ORDER BY ledger_id NULLS LAST, dataset_id, item_pos) = 1
