-- Each handle with the lowest handle that it can reach, found by passing on lower labels.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT source, target FROM mention_pairs UNION SELECT target, source FROM mention_pairs
), lowest (handle, group_handle) USING KEY (handle) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(lowest.group_handle)
    FROM lowest
    JOIN links ON source = lowest.handle
    JOIN recurring.lowest known ON known.handle = target AND lowest.group_handle < known.group_handle
    GROUP BY target
)
SELECT handle, group_handle, count(*) OVER (PARTITION BY group_handle) AS group_size FROM lowest
