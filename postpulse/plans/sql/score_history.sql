-- The scores of the historical posts, without their time of scoring.
SELECT source_id AS record_id, state, state_code, sentiment, subject AS name
FROM merge_post_feeds JOIN current_scores USING (tweet)
WHERE feed = 'history'
