-- Twenty iterations of PageRank over the mentions.
WITH RECURSIVE handles AS MATERIALIZED (
    SELECT handle, count(*) FILTER (incoming) AS mentioned_by, count(*) FILTER (NOT incoming) AS mentions,
        count(*) OVER () AS n
    FROM (SELECT source AS handle, false AS incoming FROM mention_pairs UNION ALL SELECT target, true FROM mention_pairs)
    GROUP BY handle
), ranks AS (
    SELECT 0 AS iteration, handle, mentions, 1 / n AS influence FROM handles
    UNION ALL
    SELECT (SELECT max(iteration) + 1 FROM ranks), handle, mentions,
        0.15 / n + 0.85 * (coalesce(received, 0) + (SELECT coalesce(sum(influence), 0) FROM ranks WHERE mentions = 0) / n)
    FROM handles
    LEFT JOIN (
        SELECT target AS handle, sum(influence / mentions) AS received
        FROM ranks JOIN mention_pairs ON source = ranks.handle GROUP BY target
    ) USING (handle)
    WHERE (SELECT max(iteration) FROM ranks) < 20
)
SELECT handle, influence, mentioned_by, handles.mentions
FROM ranks JOIN handles USING (handle)
WHERE iteration = 20
