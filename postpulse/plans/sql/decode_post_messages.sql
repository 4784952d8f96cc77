-- The fields and the outcome of each input message.
SELECT message_id, subject, document ->> 'tweet' AS tweet, document ->> 'state' AS state,
    document ->> 'state_code' AS state_code,
    CASE WHEN document IS NULL THEN 'malformed' WHEN tweet IS NULL THEN 'no_text' ELSE 'ok' END AS outcome
FROM post_messages
LEFT JOIN (FROM sound_json WHERE json_type(document) = 'OBJECT') ON text = try(decode(payload))
