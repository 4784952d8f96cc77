-- Each subject's daily shares by post, by engagement and by followers.
SELECT subject, created_at::DATE AS post_date, count(*) AS posts, sum(p.engagement)::BIGINT AS engagement,
    avg(sentiment) AS positive_share,
    sum(p.engagement * sentiment) / nullif(sum(p.engagement), 0) AS engagement_share,
    sum(followers * sentiment) / nullif(sum(followers), 0) AS follower_share
FROM (SELECT *, greatest(user_followers_count, 0) AS followers FROM scored_archive) p
GROUP BY ALL
