-- The messages not sent within ten minutes of the previous equal one.
SELECT message_id, subject, sent_at
FROM post_messages
WHERE payload IS NOT NULL
QUALIFY (
    lag(sent_at) OVER (PARTITION BY subject, payload ORDER BY message_id)
    BETWEEN sent_at - INTERVAL 600 SECONDS AND sent_at + INTERVAL 600 SECONDS
) IS NOT TRUE
