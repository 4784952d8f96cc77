-- The posts credited to a state that lies within another.
SELECT subject, state AS published_state, state_2 AS enclosing_state, count(*) AS posts,
    count(DISTINCT user_id) AS authors, posts / any_value(credited) AS state_share
FROM (SELECT *, count(*) OVER (PARTITION BY subject, state) AS credited FROM archive_states)
WHERE state = state_1 AND state_2 != state_1
    AND (state_2 = 'District of Columbia' OR state_2 IN (SELECT state FROM us_states))
GROUP BY subject, state, state_2
