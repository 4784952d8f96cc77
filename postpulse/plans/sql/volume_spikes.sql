-- The hours with more than three times the hourly volume of the day before.
SELECT name, hour_start, count(*) AS scores,
    coalesce(sum(scores) OVER day_before, 0) / 24 AS baseline, avg(sentiment) AS positive_share
FROM (SELECT *, date_trunc('hour', scored_at) AS hour_start FROM decode_sentiment_messages)
GROUP BY name, hour_start
WINDOW day_before AS (
    PARTITION BY name ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY scores >= 5 AND scores > 3 * baseline
    AND hour_start >= min(hour_start) OVER (PARTITION BY name) + INTERVAL 24 HOURS
