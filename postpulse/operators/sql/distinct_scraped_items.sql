-- Each scraped item once, under the archive's column names.
SELECT DISTINCT
    dataset_id, item_pos, subject, id AS tweet_id, created_at, text AS tweet,
    like_count AS likes, retweet_count, author.id AS user_id, author.user_name AS user_name,
    author.name AS user_screen_name, author.description AS user_description,
    author.created_at AS user_join_date, author.followers AS user_followers_count,
    author.location AS user_location, id IS NOT NULL AND author IS NOT NULL AS accepted
FROM scraped_posts
