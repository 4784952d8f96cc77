-- The items without an id or an author.
SELECT dataset_id, item_pos, subject, tweet_id, tweet,
    if(tweet_id IS NULL, 'missing_id', 'missing_author') AS reason
FROM distinct_scraped_items
WHERE NOT accepted
