-- The posts that were downloaded with several texts, and the first and last of those.
WITH sightings AS (
    SELECT subject, id AS tweet_id, tweet, sentiment,
        row_number() OVER (ORDER BY fetched_at, dataset_id, item_pos) AS turn
    FROM scraped_posts JOIN dataset_fetches USING (dataset_id) JOIN current_scores ON tweet = text
    WHERE http_status = 200 AND id IS NOT NULL
)
SELECT subject, tweet_id, count(DISTINCT tweet) AS versions,
    arg_min(tweet, turn) AS first_tweet, arg_max(tweet, turn) AS last_tweet,
    arg_min(sentiment, turn) AS first_sentiment, arg_max(sentiment, turn) AS last_sentiment
FROM sightings
GROUP BY ALL
HAVING versions > 1
