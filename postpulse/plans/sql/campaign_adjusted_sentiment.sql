-- Each subject's share per state, by posts and by distinct cleaned texts.
SELECT subject, state, count(*) AS posts, count(DISTINCT clean_text) AS wordings,
    avg(sentiment) AS positive_share,
    count(DISTINCT clean_text) FILTER (sentiment = 1) / wordings AS adjusted_share,
    positive_share - adjusted_share AS copy_effect
FROM scored_archive JOIN text_lemmas ON text = tweet
WHERE state IS NOT NULL
GROUP BY subject, state
