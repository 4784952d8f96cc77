-- The masked text of each scraped item.
SELECT dataset_id, item_pos, masked_text FROM distinct_scraped_items LEFT JOIN masked_texts ON text = tweet
