-- How often each word and each pair of adjacent words occurs in each text.
SELECT text, lower(term) AS term, count(*) AS occurrences
FROM (
    SELECT text, unnest(lemmas || list_transform(lemmas[2:], lambda word, i: lemmas[i] || ' ' || word)) AS term
    FROM text_lemmas
)
GROUP BY ALL
