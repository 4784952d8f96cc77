-- Each subject's historical records by verdict.
WITH records AS (
    SELECT record_id, subject, nullif(COLUMNS(* EXCLUDE (record_id, subject)), '') FROM history_posts
), judged AS (
    SELECT record_id, subject,
        CASE
            WHEN r.state IS NULL THEN 'no_state'
            WHEN s.state IS NULL THEN 'other_state'
            WHEN tweet IS NULL THEN 'no_text'
            WHEN r.state_code IS DISTINCT FROM s.state_code THEN 'wrong_code'
            ELSE 'ok'
        END AS verdict,
        record_id > min(record_id) OVER (
            PARTITION BY subject, created_at, tweet_id, tweet, likes, retweet_count, user_id, country, r.state, r.state_code
        ) AS is_repeat
    FROM records r LEFT JOIN us_states s ON s.state = r.state
)
SELECT subject, verdict, count(*) AS records, count(*) FILTER (is_repeat) AS repeats,
    min(record_id) AS first_record_id
FROM judged
GROUP BY ALL
