-- Each model's confusion counts on the labelled posts.
WITH outcomes AS (
    SELECT model_name, m.sentiment AS prediction, p.sentiment AS label
    FROM labeled_posts p JOIN model_scores m ON text = tweet
    WHERE p.sentiment IN (0, 1)
)
SELECT model_name,
    count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
    avg((prediction = label)::INT) AS accuracy,
    avg(label) FILTER (prediction = 1) AS positive_precision,
    avg(prediction) FILTER (label = 1) AS positive_recall,
    2 * true_positives / nullif(sum(prediction + label), 0) AS f1
FROM sentiment_models LEFT JOIN outcomes USING (model_name)
GROUP BY model_name
