-- Each author's handle with each other handle that it mentions.
SELECT DISTINCT lower(user_name) AS source, lower(regexp_extract(pieces[place], '^\w+')) AS target
FROM (
    SELECT user_name, split(' ' || tweet, '@') AS pieces, generate_subscripts(pieces, 1) AS place
    FROM post_archive
)
WHERE place > 1 AND NOT regexp_matches(pieces[place - 1], '\w$') AND target NOT IN ('', source)
