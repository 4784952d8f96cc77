-- The route of each scraped row.
SELECT dataset_id, item_pos, subject, id AS tweet_id,
    CASE
        WHEN id IS NULL OR author IS NULL THEN 'rejected'
        WHEN country IS NULL THEN 'unlocated'
        WHEN country != 'United States' THEN 'foreign'
        WHEN p.state IS NULL THEN 'no_state'
        ELSE 'publish'
    END AS route,
    if(route = 'publish', p.state, NULL) AS state, if(route = 'publish', p.state_code, NULL) AS state_code
FROM scraped_posts LEFT JOIN located_states p ON location_query = author.location
