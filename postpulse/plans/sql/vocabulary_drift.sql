-- Each subject's daily tokens that the current model does not know.
WITH tokens AS (
    SELECT archive_id, token, token NOT IN (
        SELECT unnest(terms).term FROM sentiment_models WHERE model_name = 'current'
    ) AS is_unknown
    FROM (SELECT archive_id, lower(unnest(lemmas)) AS token FROM post_archive JOIN text_lemmas ON text = tweet)
), uses AS (
    SELECT subject, created_at::DATE AS post_date, archive_id, token, is_unknown,
        count(*) OVER (PARTITION BY subject, post_date, token) AS frequency
    FROM post_archive LEFT JOIN tokens USING (archive_id)
    WHERE tweet IS NOT NULL AND created_at IS NOT NULL
)
SELECT subject, post_date, count(DISTINCT archive_id) AS posts,
    posts - count(DISTINCT archive_id) FILTER (NOT is_unknown) AS blind_posts,
    count(token) AS tokens, count(*) FILTER (is_unknown) AS unknown_tokens, avg(is_unknown::INT) AS unknown_share,
    first(token ORDER BY frequency DESC, token) FILTER (is_unknown) AS top_unknown
FROM uses
GROUP BY subject, post_date
