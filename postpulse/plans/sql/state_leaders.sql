-- The two best-placed subjects of each state.
WITH ranked AS (
    SELECT state, name, count(*) AS n, sum(sentiment) AS positives, positives / n AS share,
        row_number() OVER (PARTITION BY state ORDER BY share DESC, n DESC, name) AS place
    FROM decode_sentiment_messages WHERE state IS NOT NULL GROUP BY state, name
), compared AS (
    SELECT a.state, a.name AS leader, b.name AS runner_up, a.share AS leader_share,
        a.share - b.share AS share_gap, (a.positives + b.positives) / (a.n + b.n) AS pooled,
        1 / a.n + 1 / b.n AS inverse_sizes
    FROM ranked a LEFT JOIN ranked b ON b.state = a.state AND b.place = 2
    WHERE a.place = 1
)
SELECT * EXCLUDE (pooled, inverse_sizes),
    share_gap / nullif(sqrt(pooled * (1 - pooled) * inverse_sizes), 0) AS z_score
FROM compared
