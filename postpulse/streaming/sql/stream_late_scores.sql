-- The scores more than ten minutes behind the newest that arrived before them.
SELECT message_id, name, scored_at, max(scored_at) OVER earlier AS newest_before,
    date_diff('second', scored_at, newest_before) AS late_seconds
FROM decode_sentiment_messages
WINDOW earlier AS (PARTITION BY name ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY late_seconds > 600
