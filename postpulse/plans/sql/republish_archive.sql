-- The archived posts that have a state.
SELECT archive_id, subject, tweet, state, state_code FROM archive_states WHERE state IS NOT NULL
