-- What each subject has stored after one undisturbed load.
WITH archive AS (
    SELECT subject, count(*) AS archive_rows, count(DISTINCT tweet_id) AS distinct_posts
    FROM (SELECT subject, tweet_id FROM post_archive UNION ALL SELECT subject, tweet_id FROM ingest_posts)
    GROUP BY subject
), ledger AS (
    SELECT subject, count(*) AS ledger_rows, count(*) FILTER (status = 0) AS pending_rows
    FROM ingest_update_ledger GROUP BY subject
), topics AS (
    SELECT subject, count(DISTINCT [tweet, state]) AS distinct_messages, count(*) AS messages
    FROM ingest_publish_posts GROUP BY subject
)
SELECT subject, coalesce(COLUMNS(* EXCLUDE (subject)), 0)
FROM (FROM archive FULL JOIN ledger USING (subject) LEFT JOIN topics USING (subject))
