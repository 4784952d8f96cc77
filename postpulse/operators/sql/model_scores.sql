-- The margin and sentiment of each text under each model, by walking every tree from its root.
WITH RECURSIVE nodes AS (
    SELECT model_name, unnest(nodes, recursive := true) FROM sentiment_models
), numbered AS MATERIALIZED (
    SELECT text, row_number() OVER () AS text_no FROM masked_texts
), weights AS MATERIALIZED (
    SELECT model_name, text_no, term, weight FROM text_weights JOIN numbered USING (text)
), walk AS (
    SELECT text_no, nodes.* FROM numbered JOIN nodes ON node = 0
    UNION ALL
    SELECT walk.text_no, child.*
    FROM walk
    LEFT JOIN weights USING (model_name, text_no, term)
    JOIN nodes child ON child.model_name = walk.model_name AND child.tree = walk.tree
        AND child.node = if(coalesce(weight, 0) <= walk.threshold, walk.low, walk.high)
)
SELECT model_name, text, margin, (margin > 0)::INT AS sentiment
FROM (SELECT model_name, text_no, sum(leaf) AS margin FROM walk GROUP BY ALL)
JOIN numbered USING (text_no)
