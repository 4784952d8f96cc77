-- Each subject's posts per hashtag.
SELECT subject, hashtag, count(*) AS posts, count(DISTINCT user_id) AS authors,
    avg(sentiment) AS positive_share, min(created_at) AS first_used, max(created_at) AS last_used
FROM (SELECT DISTINCT *, lower(unnest(regexp_extract_all(tweet, '#([\pL\p{Nd}_]+)', 1))) AS hashtag FROM scored_archive)
GROUP BY ALL
