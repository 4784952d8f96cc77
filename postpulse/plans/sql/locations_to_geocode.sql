-- The locations without a final answer.
SELECT user_location, if(location_query IS NULL, 'unseen', 'failed') AS reason,
    count(*) AS items, count(DISTINCT user_id) AS authors
FROM distinct_scraped_items LEFT JOIN geocoder_responses ON location_query = user_location
WHERE user_location IS NOT NULL AND http_status IS DISTINCT FROM 200
GROUP BY ALL
