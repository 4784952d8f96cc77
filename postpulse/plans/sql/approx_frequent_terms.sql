-- The lemmas that make up at least half a percent of a subject's scraped tokens.
SELECT subject, token, count(*) AS occurrences,
    (sum(occurrences) OVER (PARTITION BY subject))::BIGINT AS total_tokens
FROM (SELECT subject, unnest(lemmas) AS token FROM scraped_posts JOIN text_lemmas USING (text))
GROUP BY subject, token
QUALIFY occurrences * 200 >= total_tokens
