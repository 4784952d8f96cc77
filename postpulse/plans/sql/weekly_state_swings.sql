-- The change in share between consecutive weeks, ranked by size.
WITH weeks AS (
    SELECT name, state, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS scores,
        sum(sentiment) / count(*) AS share
    FROM decode_sentiment_messages GROUP BY ALL
)
SELECT w.name, w.state, w.week_start, w.scores, p.scores AS previous_scores, w.share - p.share AS swing,
    (row_number() OVER (PARTITION BY w.name, w.week_start ORDER BY round(abs(swing), 9) DESC, w.state))::INT AS swing_rank
FROM weeks w JOIN weeks p ON p.name = w.name AND p.state = w.state AND p.week_start = w.week_start - 7
