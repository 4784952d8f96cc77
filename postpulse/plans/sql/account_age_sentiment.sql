-- Each subject's posts by the age of their account.
SELECT subject,
    CASE
        WHEN created_at >= user_join_date + INTERVAL 1825 DAYS THEN 1825
        WHEN created_at >= user_join_date + INTERVAL 365 DAYS THEN 365
        WHEN created_at >= user_join_date + INTERVAL 30 DAYS THEN 30
        WHEN created_at >= user_join_date THEN 0
    END AS min_age_days,
    count(*) AS posts, count(DISTINCT user_id) AS authors, avg(sentiment) AS positive_share
FROM scored_archive
GROUP BY ALL
