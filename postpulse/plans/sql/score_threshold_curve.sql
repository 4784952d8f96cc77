-- What the current model flags at each threshold.
WITH examples AS (
    SELECT margin, p.sentiment AS label
    FROM labeled_posts p JOIN current_scores USING (tweet) WHERE p.sentiment IN (0, 1)
)
SELECT step, threshold, count(*) FILTER (margin > threshold) AS flagged,
    count(*) FILTER (margin > threshold AND label = 1) AS true_positives,
    avg(label) FILTER (margin > threshold) AS positive_precision,
    avg((margin > threshold)::INT) FILTER (label = 1) AS positive_recall,
    avg((margin > threshold)::INT) FILTER (label = 0) AS false_positive_rate
FROM (SELECT range::INT AS step, range / 8 AS threshold FROM range(-8, 9)) LEFT JOIN examples ON true
GROUP BY ALL
