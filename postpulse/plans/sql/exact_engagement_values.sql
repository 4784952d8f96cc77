-- All the values behind the estimated percentiles, in order.
SELECT subject, metric, list(amount ORDER BY amount) AS amounts
FROM (
    SELECT subject, unnest(['likes', 'retweets', 'followers']) AS metric,
        unnest([like_count, retweet_count, author.followers]) AS amount
    FROM scraped_posts
)
WHERE amount >= 0
GROUP BY ALL
