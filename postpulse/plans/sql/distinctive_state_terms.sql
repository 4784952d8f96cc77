-- The ten words of which each state has the largest part.
WITH uses AS (
    SELECT state, unnest(words) AS word, count(*) OVER (PARTITION BY state) AS state_size,
        count(*) OVER () AS country_size
    FROM archive_states JOIN text_lemmas ON text = tweet
    WHERE state IS NOT NULL
), counts AS (
    SELECT *, count(*) AS posts, (sum(posts) OVER (PARTITION BY word))::BIGINT AS all_posts
    FROM uses GROUP BY state, word, state_size, country_size
)
SELECT state, word,
    (row_number() OVER (PARTITION BY state ORDER BY posts / all_posts DESC, posts DESC, word))::INT AS word_rank,
    posts, all_posts, (posts / state_size) / (all_posts / country_size) AS lift
FROM counts
WHERE posts >= 3
QUALIFY word_rank <= 10
