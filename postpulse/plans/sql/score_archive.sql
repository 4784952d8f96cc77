-- The current model's score of each archived post.
SELECT archive_id, subject, margin, sentiment FROM post_archive LEFT JOIN current_scores USING (tweet)
