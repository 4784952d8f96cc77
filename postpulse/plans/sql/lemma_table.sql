-- The tokens of the scraped items with their lemmas.
SELECT token, lemma, count(*) AS occurrences
FROM (SELECT unnest(tokens) AS token FROM distinct_scraped_items JOIN text_tokens ON text = tweet)
JOIN token_lemmas USING (token)
GROUP BY ALL
