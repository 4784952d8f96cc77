-- The score of each message under the model in force when it was sent.
SELECT message_id, m.subject AS name, state, model_name, sentiment
FROM decode_post_messages
JOIN post_messages m USING (message_id)
JOIN model_scores ON text = tweet AND model_name = if(sent_at < TIMESTAMP '2024-04-15', 'previous', 'current')
