-- Each subject's authors by their latest state and their majority sentiment.
SELECT subject, state, count(*) AS authors, count(*) FILTER (share > 0.5) AS supporters,
    count(*) FILTER (share < 0.5) AS opponents, count(*) FILTER (share = 0.5) AS undecided,
    supporters / authors AS supporter_share
FROM (
    SELECT subject, user_id, arg_max(state, archive_id) AS state, avg(sentiment) AS share
    FROM scored_archive WHERE state IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
GROUP BY subject, state
