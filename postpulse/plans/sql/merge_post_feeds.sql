-- The archived and the historical posts from a state.
SELECT 'live' AS feed, archive_id AS source_id, subject, tweet, state, state_code
FROM archive_states WHERE state IS NOT NULL
UNION ALL
SELECT 'history', record_id, subject, nullif(tweet, ''), state, nullif(state_code, '')
FROM history_posts SEMI JOIN us_states USING (state)
