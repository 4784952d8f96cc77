-- How far each subject's archived posts get towards a state.
SELECT subject,
    CASE
        WHEN state IS NOT NULL THEN 'state'
        WHEN country = 'United States' THEN 'us_no_state'
        WHEN country IS NOT NULL THEN 'foreign'
        WHEN coalesce(user_location, '') = '' THEN 'no_location'
        ELSE 'not_found'
    END AS outcome,
    count(*) AS posts, count(DISTINCT user_id) AS authors,
    posts / sum(posts) OVER (PARTITION BY subject) AS post_share
FROM archive_states
GROUP BY subject, outcome
