-- Every distinct post text, lower-cased and with its links, emoticons and mentions masked.
-- Emoticons with a capital that no replacement can produce are left out: they never match.
WITH texts AS (
    SELECT text FROM scraped_posts
    UNION SELECT tweet FROM post_archive
    UNION SELECT tweet FROM history_posts
    UNION SELECT tweet FROM labeled_posts
    UNION SELECT tweet FROM decode_post_messages
), unlinked AS (
    SELECT text,
        regexp_replace(lower(replace(text, chr(304), 'i' || chr(775))), '(https?://| www\.)[^ ]*', ' URL', 'g') AS lowered
    FROM texts
    WHERE text IS NOT NULL
)
SELECT text,
    lowered
        .replace(':)', 'EMOJIsmile').replace(':-)', 'EMOJIsmile').replace(';d', 'EMOJIwink')
        .replace(':-E', 'EMOJIvampire').replace(':(', 'EMOJIsad').replace(':-(', 'EMOJIsad')
        .replace(':-<', 'EMOJIsad').replace(':-@', 'EMOJIshocked').replace(':@', 'EMOJIshocked')
        .replace(':-$', 'EMOJIconfused').replace(':\', 'EMOJIannoyed').replace(':#', 'EMOJImute')
        .replace(':^)', 'EMOJIsmile').replace(':-&', 'EMOJIconfused').replace('$_$', 'EMOJIgreedy')
        .replace('@@', 'EMOJIeyeroll').replace(':-!', 'EMOJIconfused').replace(':-0', 'EMOJIyell')
        .replace('<(-_-)>', 'EMOJIrobot').replace('d[-_-]b', 'EMOJIdj').replace(':''-)', 'EMOJIsadsmile')
        .replace(';)', 'EMOJIwink').replace(';-)', 'EMOJIwink').replace('=^.^=', 'EMOJIcat')
        .regexp_replace('@[^\s\pZ\x0b\x1c-\x1f\x85]+', ' USER', 'g') AS masked_text
FROM unlinked
