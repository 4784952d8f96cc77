-- Each subject's shares per state under the two models.
SELECT subject, state, count(*) AS posts,
    count(*) FILTER (old.sentiment = 0 AND new.sentiment = 1) AS turned_positive,
    count(*) FILTER (old.sentiment = 1 AND new.sentiment = 0) AS turned_negative,
    avg(old.sentiment) AS previous_share, avg(new.sentiment) AS current_share
FROM scored_archive new JOIN model_scores old ON text = tweet AND model_name = 'previous'
WHERE state IS NOT NULL
GROUP BY ALL
