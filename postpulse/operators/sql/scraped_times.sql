-- Each raw time on the archive's clock, with its offset ignored and with it applied.
WITH trimmed AS (
    SELECT raw, trim(raw, ' ') AS text
    FROM (SELECT created_at AS raw FROM scraped_posts UNION SELECT author.created_at FROM scraped_posts)
), split AS (
    SELECT raw, try_strptime(text[5:19] || text[26:], '%b %d %H:%M:%S %Y') AS clock,
        text[21:23] || ':' || text[24:25] AS utc_offset
    FROM trimmed
    WHERE regexp_full_match(text, '(?i)(mon|tue|wed|thu|fri|sat|sun) \w{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
    UNION ALL
    SELECT raw, try_strptime(replace(text[:19], 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']),
        coalesce(nullif(regexp_extract(text, '[+-]\d\d:\d\d$'), ''), '+00:00')
    FROM trimmed
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
), shifted AS (
    SELECT raw, clock,
        clock - to_minutes(utc_offset[:3]::INT * 60 + (utc_offset[1] || utc_offset[5:])::INT) AS utc
    FROM split
    WHERE year(clock) > 0
)
SELECT raw,
    timezone('Asia/Ho_Chi_Minh', timezone('UTC', clock)) AS local_time,
    timezone('Asia/Ho_Chi_Minh', timezone('UTC', utc)) AS corrected_time
FROM shifted
