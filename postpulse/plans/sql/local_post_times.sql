-- Each item's times on the archive's clock.
SELECT dataset_id, item_pos, posted.local_time AS created_at, joined.local_time AS user_join_date,
    posted.corrected_time AS created_at_corrected
FROM distinct_scraped_items i
LEFT JOIN scraped_times posted ON posted.raw = i.created_at
LEFT JOIN scraped_times joined ON joined.raw = i.user_join_date
