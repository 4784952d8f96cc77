-- The totals of every combination of subject, state and day.
SELECT grouping(name, state, score_date)::INT AS total_level, name, state, score_date,
    count(*) AS scores, sum(sentiment)::BIGINT AS positives, avg(sentiment) AS positive_share
FROM (SELECT *, scored_at::DATE AS score_date FROM decode_sentiment_messages)
GROUP BY CUBE (name, state, score_date)
HAVING scores > 0
