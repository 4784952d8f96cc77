-- The cleaned texts that several authors posted about a subject.
SELECT subject, clean_text, count(DISTINCT user_id) AS authors, count(*) AS posts,
    min(created_at) AS first_posted, max(created_at) AS last_posted, min(archive_id) AS first_archive_id
FROM post_archive JOIN text_lemmas ON text = tweet
WHERE user_id IS NOT NULL AND len(lemmas) >= 5
GROUP BY ALL
HAVING authors >= 2
