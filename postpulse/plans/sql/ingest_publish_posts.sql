-- The messages that a load publishes.
SELECT subject, tweet, state, state_code FROM items_to_load WHERE fate = 'archived' AND state IS NOT NULL
