-- The items that the next load reads, each with what becomes of it and with its place.
SELECT i.*, d.turn, p.* EXCLUDE (location_query, found),
    CASE
        WHEN NOT accepted THEN 'rejected'
        WHEN EXISTS (FROM post_archive a WHERE a.subject = i.subject AND a.tweet_id = i.tweet_id) THEN 'known'
        WHEN row_number() OVER (PARTITION BY subject, tweet_id, accepted ORDER BY turn, item_pos) > 1 THEN 'repeated'
        ELSE 'archived'
    END AS fate
FROM distinct_scraped_items i
JOIN datasets_to_load d USING (subject, dataset_id)
LEFT JOIN located_states p ON location_query = user_location
