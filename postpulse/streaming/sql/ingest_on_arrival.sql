-- The sightings that a single load over all listings archives.
SELECT subject, tweet_id, dataset_id, item_pos, likes, country FROM items_to_load WHERE fate = 'archived'
