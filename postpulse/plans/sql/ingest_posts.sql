-- The posts that a load archives, without the ids that it gives them.
SELECT subject, posted.local_time AS created_at, tweet_id, tweet, likes, retweet_count, user_id,
    user_name, user_screen_name, user_description, joined.local_time AS user_join_date,
    user_followers_count, user_location, latitude, longitude, state_1, state_2, country, 0 AS status
FROM items_to_load i
LEFT JOIN scraped_times posted ON posted.raw = i.created_at
LEFT JOIN scraped_times joined ON joined.raw = i.user_join_date
WHERE fate = 'archived'
