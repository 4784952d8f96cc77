-- The archived posts that have a text, with their state and sentiment.
SELECT *, greatest(likes, 0)::BIGINT + greatest(retweet_count, 0) AS engagement
FROM archive_states JOIN current_scores USING (tweet)
