-- Each subject's calendar days with the scores of the day and of the week up to it.
WITH calendar AS (
    SELECT name, unnest(generate_series(min(scored_at)::DATE, max(scored_at)::DATE, INTERVAL 1 DAY))::DATE AS score_date
    FROM decode_sentiment_messages GROUP BY name
)
SELECT c.name, score_date, count(*) FILTER (scored_at::DATE = score_date) AS scores,
    count(*) FILTER (scored_at::DATE = score_date AND sentiment = 1) AS positives,
    positives / nullif(scores, 0) AS positive_share, avg(sentiment) AS week_share
FROM calendar c
LEFT JOIN decode_sentiment_messages s ON s.name = c.name AND scored_at::DATE BETWEEN score_date - 6 AND score_date
GROUP BY c.name, score_date
