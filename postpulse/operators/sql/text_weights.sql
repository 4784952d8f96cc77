-- The unit-length TF-IDF weights of each text under each model.
SELECT model_name, text, term, occurrences,
    occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY model_name, text)) AS weight
FROM text_terms
JOIN (SELECT model_name, unnest(terms, recursive := true) FROM sentiment_models) USING (term)
