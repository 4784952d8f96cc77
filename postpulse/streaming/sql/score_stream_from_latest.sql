-- The scores of the messages sent from the cutover on.
SELECT message_id, name, state, state_code, sentiment
FROM score_post_stream JOIN post_messages USING (message_id)
WHERE sent_at >= TIMESTAMP '2024-04-15'
