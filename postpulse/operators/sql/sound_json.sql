-- The bodies and payloads that are strictly valid JSON. DuckDB alone also takes NaN, Infinity
-- and trailing commas, so the text outside the strings is searched for those.
SELECT text, try_cast(text AS JSON) AS document
FROM (
    SELECT body AS text FROM run_listings
    UNION SELECT body FROM geocoder_responses
    UNION SELECT try(decode(payload)) FROM post_messages
    UNION SELECT try(decode(payload)) FROM sentiment_messages
)
WHERE json_valid(text)
    AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
