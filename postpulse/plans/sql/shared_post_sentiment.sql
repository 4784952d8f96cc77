-- Each subject's shares among its own posts and those that another subject has too.
SELECT subject, count(*) FILTER (NOT shared) AS own_posts, count(*) FILTER (shared) AS shared_posts,
    avg(sentiment) FILTER (NOT shared) AS own_share, avg(sentiment) FILTER (shared) AS shared_share,
    avg(sentiment) AS overall_share
FROM (
    SELECT *, EXISTS (FROM post_archive o WHERE o.tweet_id = p.tweet_id AND o.subject != p.subject) AS shared
    FROM scored_archive p
)
GROUP BY subject
