-- Each author's runs of three or more posts at most ten minutes apart.
WITH posts AS (
    SELECT user_id, min(created_at) AS posted,
        posted > lag(posted) OVER (PARTITION BY user_id ORDER BY posted) + INTERVAL 600 SECONDS AS opens
    FROM post_archive
    WHERE user_id IS NOT NULL AND tweet_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id, tweet_id
)
SELECT user_id, min(posted) AS burst_start, max(posted) AS burst_end, count(*) AS posts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY posted) AS burst FROM posts)
GROUP BY user_id, burst
HAVING count(*) >= 3
