-- The states and electoral votes of each subject that leads somewhere.
WITH electors (state_code, votes) AS (VALUES
    ('AK', 3), ('AL', 9), ('AR', 6), ('AZ', 11), ('CA', 54), ('CO', 10), ('CT', 7), ('DE', 3), ('FL', 30), ('GA', 16),
    ('HI', 4), ('IA', 6), ('ID', 4), ('IL', 19), ('IN', 11), ('KS', 6), ('KY', 8), ('LA', 8), ('MA', 11), ('MD', 10),
    ('ME', 4), ('MI', 15), ('MN', 10), ('MO', 10), ('MS', 6), ('MT', 4), ('NC', 16), ('ND', 3), ('NE', 5), ('NH', 4),
    ('NJ', 14), ('NM', 5), ('NV', 6), ('NY', 28), ('OH', 17), ('OK', 7), ('OR', 8), ('PA', 19), ('RI', 4), ('SC', 9),
    ('SD', 3), ('TN', 11), ('TX', 40), ('UT', 6), ('VA', 13), ('VT', 3), ('WA', 12), ('WI', 10), ('WV', 4), ('WY', 3)
)
SELECT leader AS name, count(*) AS states, sum(votes)::BIGINT AS electoral_votes,
    count(*) FILTER (z_score >= 1.96) AS safe_states,
    coalesce(sum(votes) FILTER (z_score >= 1.96), 0)::BIGINT AS safe_votes,
    sum(votes) / 535 AS vote_share
FROM state_leaders JOIN us_states USING (state) JOIN electors USING (state_code)
GROUP BY leader
