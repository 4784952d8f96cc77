-- The terms of two or more labelled posts.
SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_index, count(*) AS documents,
    ln((1 + (SELECT count(tweet) FROM labeled_posts)) / (1 + count(*))) + 1 AS idf
FROM labeled_posts JOIN text_terms ON text = tweet
GROUP BY term
HAVING count(*) >= 2
