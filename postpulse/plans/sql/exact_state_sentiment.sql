-- The true shares behind the sampled ones.
SELECT subject, state, count(*) AS posts, avg(sentiment) AS positive_share
FROM scored_archive
WHERE state IS NOT NULL
GROUP BY ALL
