-- The gap between each two subjects in each six-hour window.
WITH windows AS (
    SELECT name, window_start, count(*) AS scores, sum(sentiment) / count(*) AS share
    FROM (
        SELECT *, date_trunc('hour', scored_at) - to_hours(unnest(range(6))) AS window_start
        FROM decode_sentiment_messages
    )
    GROUP BY ALL
)
SELECT window_start, a.name AS name_a, b.name AS name_b, a.scores AS scores_a, b.scores AS scores_b,
    a.share - b.share AS share_gap
FROM windows a JOIN windows b USING (window_start)
WHERE a.name < b.name
