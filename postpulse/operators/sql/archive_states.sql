-- Each archived post with the state that it counts for.
SELECT p.*, coalesce(a.state, b.state) AS state, coalesce(a.state_code, b.state_code) AS state_code
FROM post_archive p
LEFT JOIN us_states a ON p.country = 'United States' AND a.state = p.state_1
LEFT JOIN us_states b ON p.country = 'United States' AND b.state = p.state_2
