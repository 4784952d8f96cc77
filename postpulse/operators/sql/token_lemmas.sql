-- Each token's lemma, found by undoing plural endings on the token.
WITH tokens AS (
    SELECT DISTINCT unnest(tokens) AS token FROM text_tokens
), endings (plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
        ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
), candidates AS (
    SELECT token, token AS candidate FROM tokens
    UNION ALL
    SELECT token, base_form FROM tokens JOIN lexicon ON word = token AND kind = 'irregular'
    UNION ALL
    SELECT token, left(token, -length(plural)) || singular
    FROM tokens JOIN endings ON ends_with(token, plural)
    WHERE token NOT IN (SELECT word FROM lexicon WHERE kind = 'irregular')
)
SELECT token,
    coalesce(
        first(candidate ORDER BY length(candidate), candidate != token, candidate)
            FILTER (candidate IN (SELECT word FROM lexicon WHERE kind = 'noun')),
        token
    ) AS lemma
FROM candidates
GROUP BY token
