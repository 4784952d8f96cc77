-- What becomes of the items of each dataset that a load reads.
SELECT subject, dataset_id, count(fate) AS items,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'known') AS known,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'archived') AS archived,
    count(country) FILTER (fate = 'archived') AS located,
    count(state) FILTER (fate = 'archived') AS published
FROM datasets_to_load LEFT JOIN items_to_load USING (subject, dataset_id)
GROUP BY ALL
