-- The rows that compaction keeps and removes, per subject and day.
SELECT subject, created_at::DATE AS post_date,
    count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS removed_rows,
    min(archive_id) FILTER (kept) AS first_archive_id, max(archive_id) FILTER (kept) AS last_archive_id
FROM (
    SELECT *, tweet_id IS NULL OR archive_id = min(archive_id) OVER (PARTITION BY subject, tweet_id) AS kept
    FROM post_archive
)
GROUP BY ALL
