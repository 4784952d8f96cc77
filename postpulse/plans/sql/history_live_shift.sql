-- Each subject's share per state in the two feeds.
SELECT subject, state,
    count(*) FILTER (feed = 'history') AS history_posts, count(*) FILTER (feed = 'live') AS live_posts,
    avg(sentiment) FILTER (feed = 'history') AS history_share, avg(sentiment) FILTER (feed = 'live') AS live_share,
    live_share - history_share AS share_shift
FROM merge_post_feeds JOIN current_scores USING (tweet)
GROUP BY subject, state
