-- The true counts behind the estimate of authors per subject and state.
SELECT subject, state, count(*) AS item_rows, count(DISTINCT author.id) AS authors
FROM scraped_posts JOIN located_states ON location_query = author.location
WHERE author.id IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
