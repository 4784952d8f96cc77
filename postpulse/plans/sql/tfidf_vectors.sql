-- The current model's weights for each archived post.
SELECT archive_id, term, occurrences::INT AS occurrences, weight
FROM post_archive JOIN text_weights ON text = tweet
WHERE model_name = 'current'
