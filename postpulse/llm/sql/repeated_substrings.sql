-- Each document's words outside every run of twenty that also starts earlier in the corpus.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER next_twenty AS wording
    FROM placed_words
    WINDOW next_twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER next_twenty = 20
),
later_windows AS (
    SELECT doc_id, start
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, start) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later_windows
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed_words
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts
LEFT JOIN kept USING (doc_id)
