-- The messages of the sentiment topic that are scores.
SELECT message_id, document ->> 'name' AS name, document ->> 'state' AS state,
    document ->> 'state_code' AS state_code, try_cast(document ->> 'sentiment' AS INT) AS sentiment,
    try_strptime(document ->> 'timestamp', '%Y-%m-%d %H:%M:%S') AS scored_at
FROM sentiment_messages JOIN sound_json ON text = try(decode(payload))
WHERE json_type(document, 'name') = 'VARCHAR'
    AND json_type(document, 'sentiment') IN ('BIGINT', 'UBIGINT') AND sentiment IN (0, 1)
    AND scored_at::VARCHAR = (document ->> 'timestamp')
