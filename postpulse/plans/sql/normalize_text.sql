-- The cleaned text of each scraped item.
SELECT dataset_id, item_pos, clean_text, len(lemmas)::INT AS token_count
FROM distinct_scraped_items LEFT JOIN text_lemmas ON text = tweet
