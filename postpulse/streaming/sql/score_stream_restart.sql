-- The totals of an undisturbed scoring run.
SELECT name, state, count(*) AS scores, count(*) AS distinct_messages, sum(sentiment)::BIGINT AS positives
FROM score_post_stream
GROUP BY ALL
