-- The place of each scraped item.
SELECT dataset_id, item_pos, user_location, latitude, longitude, state_1, state_2, country
FROM distinct_scraped_items LEFT JOIN parse_geocoder_responses ON location_query = user_location
