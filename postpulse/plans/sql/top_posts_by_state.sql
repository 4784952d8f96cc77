-- The three most engaging posts per subject, state and sentiment.
SELECT subject, state, sentiment,
    (row_number() OVER (PARTITION BY subject, state, sentiment ORDER BY engagement DESC, archive_id))::INT AS post_rank,
    archive_id, engagement, tweet
FROM scored_archive
WHERE state IS NOT NULL
    AND (tweet_id IS NULL OR archive_id IN (SELECT min(archive_id) FROM post_archive GROUP BY subject, tweet_id))
QUALIFY post_rank <= 3
