-- The totals of each subject, state and hour.
SELECT name, state, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS scores, sum(sentiment)::BIGINT AS positives, avg(sentiment) AS positive_share
FROM (SELECT *, date_trunc('hour', scored_at) AS window_start FROM decode_sentiment_messages)
GROUP BY ALL
