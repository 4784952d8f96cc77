-- The archive's counts after taking over those of each post's newest sighting.
WITH newest AS (
    SELECT subject, id AS tweet_id, like_count AS seen_likes, retweet_count AS seen_retweets
    FROM scraped_posts JOIN dataset_fetches USING (dataset_id)
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY subject, id ORDER BY fetched_at DESC, dataset_id DESC, item_pos DESC) = 1
), merged AS (
    SELECT *, if(seen_likes >= 0, seen_likes, likes) AS new_likes,
        if(seen_retweets >= 0, seen_retweets, retweet_count) AS new_retweets
    FROM post_archive LEFT JOIN newest USING (subject, tweet_id)
)
SELECT archive_id, subject, tweet_id, new_likes AS likes, new_retweets AS retweet_count,
    new_likes IS DISTINCT FROM merged.likes OR new_retweets IS DISTINCT FROM merged.retweet_count AS changed
FROM merged
