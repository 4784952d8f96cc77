-- The days on which the subject with the best share so far changed.
WITH standings AS (
    SELECT d.state, score_date, name, sum(sentiment) / count(*) AS share
    FROM (SELECT DISTINCT state, scored_at::DATE AS score_date FROM decode_sentiment_messages) d
    JOIN decode_sentiment_messages s ON s.state = d.state AND scored_at::DATE <= score_date
    GROUP BY ALL
), leaders AS (
    FROM standings QUALIFY row_number() OVER (PARTITION BY state, score_date ORDER BY share DESC, name) = 1
)
SELECT state, score_date, name AS leader,
    lag(name) OVER (PARTITION BY state ORDER BY score_date) AS previous_leader, share AS leader_share
FROM leaders
QUALIFY leader IS DISTINCT FROM previous_leader
