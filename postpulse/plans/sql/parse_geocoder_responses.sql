-- The place of each location text, from the first hit of its answer.
WITH hits AS (
    SELECT location_query, document ->> '$[0].lat' AS latitude, document ->> '$[0].lon' AS longitude,
        list_transform(
            split(document ->> '$[0].display_name', ','),
            lambda piece: regexp_replace(
                piece, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'
            )
        ) AS pieces
    FROM geocoder_responses JOIN sound_json ON text = body
    WHERE http_status = 200 AND latitude IS NOT NULL AND longitude IS NOT NULL AND pieces IS NOT NULL
)
SELECT location_query, pieces IS NOT NULL AS found, latitude, longitude,
    pieces[-3] AS state_1, pieces[-2] AS state_2, pieces[-1] AS country
FROM geocoder_responses LEFT JOIN hits USING (location_query)
