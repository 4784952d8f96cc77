-- The totals of each subject and state.
SELECT name, state, count(*) AS scores, sum(sentiment)::BIGINT AS positives,
    avg(sentiment) AS positive_share, max(scored_at) AS last_scored_at
FROM decode_sentiment_messages
GROUP BY ALL
