-- The runs of each subject's scores in a state that are at most half an hour apart.
WITH scores AS (
    SELECT name, state, scored_at,
        scored_at > lag(scored_at) OVER (PARTITION BY name, state ORDER BY scored_at) + INTERVAL 30 MINUTES AS opens
    FROM decode_sentiment_messages
    WHERE state IS NOT NULL
)
SELECT name, state, min(scored_at) AS session_start, max(scored_at) AS session_end, count(*) AS scores,
    date_diff('second', lag(session_end) OVER (PARTITION BY name, state ORDER BY run), session_start) AS silence_seconds
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name, state ORDER BY scored_at) AS run FROM scores)
GROUP BY name, state, run
