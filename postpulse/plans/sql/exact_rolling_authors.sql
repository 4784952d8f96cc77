-- The true counts behind the estimate of authors per rolling week.
WITH posts AS (
    SELECT subject, created_at::DATE AS post_date, user_id
    FROM post_archive WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT subject, post_date, count(*) AS posts,
    (
        SELECT count(DISTINCT user_id) FROM posts w
        WHERE w.subject = p.subject AND w.post_date BETWEEN p.post_date - 6 AND p.post_date
    ) AS week_authors
FROM posts p
GROUP BY subject, post_date
