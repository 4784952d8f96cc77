-- The finished datasets with posts that the archive lacks.
SELECT subject, dataset_id, count(DISTINCT tweet_id) AS posts,
    count(DISTINCT tweet_id) FILTER (archive_id IS NULL) AS missing_posts,
    min(item_pos) FILTER (archive_id IS NULL) AS first_missing_pos
FROM distinct_scraped_items
SEMI JOIN (FROM dataset_ledger WHERE status = 1) USING (subject, dataset_id)
SEMI JOIN (FROM dataset_fetches WHERE http_status = 200) USING (dataset_id)
LEFT JOIN post_archive USING (subject, tweet_id)
WHERE accepted
GROUP BY ALL
HAVING missing_posts > 0
