-- Each author's unbroken runs of one location.
WITH posts AS (
    SELECT user_id, user_location, created_at,
        row_number() OVER (PARTITION BY user_id ORDER BY created_at, archive_id) AS place,
        place - row_number() OVER (PARTITION BY user_id, user_location ORDER BY created_at, archive_id) AS run
    FROM post_archive
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, row_number() OVER runs AS period_no, user_location, min(created_at) AS valid_from,
    lead(valid_from) OVER runs AS valid_to, count(*) AS posts
FROM posts
GROUP BY user_id, user_location, run
WINDOW runs AS (PARTITION BY user_id ORDER BY min(place))
