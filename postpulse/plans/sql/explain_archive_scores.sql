-- Each term's share of each archived post's margin, from the mean leaf below every node on its way.
WITH RECURSIVE nodes AS (
    SELECT unnest(nodes, recursive := true) FROM sentiment_models WHERE model_name = 'current'
), weights AS MATERIALIZED (
    SELECT archive_id, term, weight
    FROM text_weights JOIN post_archive ON tweet = text
    WHERE model_name = 'current'
), walk AS (
    SELECT archive_id, NULL::INT AS parent, nodes.*
    FROM post_archive JOIN nodes ON node = 0 AND tweet IS NOT NULL
    UNION ALL
    SELECT walk.archive_id, walk.node, child.*
    FROM walk
    LEFT JOIN weights USING (archive_id, term)
    JOIN nodes child ON child.tree = walk.tree
        AND child.node = if(coalesce(weight, 0) <= walk.threshold, walk.low, walk.high)
), node_values AS (
    SELECT tree, node, term, avg(final_leaf) AS value
    FROM (SELECT *, max(leaf) OVER (PARTITION BY archive_id, tree) AS final_leaf FROM walk)
    GROUP BY ALL
)
SELECT walk.archive_id, weights.term, sum(own.value - coalesce(above.value, 0)) AS contribution
FROM walk
JOIN node_values own USING (tree, node)
LEFT JOIN node_values above ON above.tree = walk.tree AND above.node = walk.parent
LEFT JOIN weights ON weights.archive_id = walk.archive_id AND weights.term = above.term
GROUP BY ALL
