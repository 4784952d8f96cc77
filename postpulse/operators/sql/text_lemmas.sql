-- The lemmas of each text in order: all of them, and those of its content words.
WITH uses AS (
    SELECT text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM text_tokens
), lists AS (
    SELECT text, list(lemma ORDER BY place) AS lemmas,
        list(lemma ORDER BY place) FILTER (token NOT IN (SELECT word FROM lexicon WHERE kind = 'stop')) AS content
    FROM uses JOIN token_lemmas USING (token)
    GROUP BY text
)
SELECT text, coalesce(lemmas, []) AS lemmas, coalesce(content, []) AS content,
    coalesce(array_to_string(lists.lemmas, ' ') || ' ', '') AS clean_text,
    list_distinct(list_filter(lists.content, lambda word: word = lower(word))) AS words
FROM text_tokens LEFT JOIN lists USING (text)
