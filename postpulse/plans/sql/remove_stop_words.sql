-- The content words of each archived post.
SELECT archive_id, content AS tokens, (len(lemmas) - len(content))::INT AS removed
FROM post_archive LEFT JOIN text_lemmas ON text = tweet
