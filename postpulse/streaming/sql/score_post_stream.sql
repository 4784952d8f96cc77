-- The score of each input message, without its time of scoring.
SELECT message_id, subject AS message_key, state, state_code, sentiment, subject AS name
FROM decode_post_messages JOIN current_scores USING (tweet)
