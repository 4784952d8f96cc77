-- The totals of each subject and state.
SELECT name, state, count(*) AS scores, sum(sentiment)::BIGINT AS positives,
    avg(sentiment) AS positive_share, scores / sum(scores) OVER (PARTITION BY name) AS volume_share
FROM decode_sentiment_messages
GROUP BY name, state
