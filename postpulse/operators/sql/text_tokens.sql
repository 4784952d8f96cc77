-- The tokens of each text before lemmas. A letter is dropped if the two before it are the same.
SELECT text,
    regexp_extract_all(masked_text, '[A-Za-z0-9]+')
        .list_transform(lambda word: array_to_string(
            list_filter(split(word, ''), lambda letter, i: i < 3 OR word[i - 2:i - 1] != letter || letter), ''
        ))
        .list_filter(lambda word: regexp_full_match(word, '[A-Za-z]{3,}')) AS tokens
FROM masked_texts
