-- Each subject's ten hashtags in most messages per day.
WITH counts AS (
    SELECT subject, sent_date, hashtag, count(DISTINCT message_id) AS messages
    FROM (
        SELECT message_id, subject, sent_at::DATE AS sent_date,
            lower(unnest(regexp_extract_all(tweet, '#([\pL\p{Nd}_]+)', 1))) AS hashtag
        FROM decode_post_messages JOIN post_messages USING (message_id, subject)
    )
    GROUP BY ALL
)
SELECT c.subject, c.sent_date, c.hashtag,
    (row_number() OVER (PARTITION BY c.subject, c.sent_date ORDER BY c.messages DESC, c.hashtag))::INT AS tag_rank,
    c.messages, coalesce(p.messages, 0) AS previous_messages
FROM counts c
LEFT JOIN counts p ON p.subject = c.subject AND p.hashtag = c.hashtag AND p.sent_date = c.sent_date - 1
QUALIFY tag_rank <= 10
