-- Each author's newest profile, a scraped one before any archived one.
WITH sightings AS (
    SELECT 'archive' AS source, archive_id, COLUMNS('^user_(id|name|screen_name|followers_count|location)$')
    FROM post_archive
    UNION ALL BY NAME
    SELECT 'scrape' AS source, *
    FROM distinct_scraped_items JOIN dataset_fetches USING (dataset_id) WHERE http_status = 200
)
SELECT user_id, user_name, user_screen_name, user_followers_count, user_location,
    if(count(DISTINCT source) OVER author = 2, 'both', source) AS origin
FROM sightings
WHERE user_id IS NOT NULL
WINDOW author AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    author ORDER BY source DESC, fetched_at DESC, dataset_id DESC, item_pos DESC, archive_id DESC
) = 1
