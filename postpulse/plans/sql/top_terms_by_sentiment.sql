-- The fifty content words in most posts per subject and sentiment.
SELECT subject, sentiment, word,
    (row_number() OVER (PARTITION BY subject, sentiment ORDER BY count(*) DESC, word))::INT AS word_rank,
    count(*) AS posts, posts / any_value(group_size) AS post_share
FROM (
    SELECT subject, sentiment, unnest(words) AS word, count(*) OVER (PARTITION BY subject, sentiment) AS group_size
    FROM scored_archive JOIN text_lemmas ON text = tweet
)
GROUP BY subject, sentiment, word
QUALIFY word_rank <= 50
