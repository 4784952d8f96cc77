-- The dense cells, each with the lowest dense cell that it can reach.
WITH RECURSIVE dense AS (
    SELECT floor(lat * 4)::INT AS cell_lat, floor(lon * 4)::INT AS cell_lon, count(*) AS posts
    FROM archive_coordinates GROUP BY ALL HAVING posts >= 3
), reach AS (
    SELECT cell_lat, cell_lon, [cell_lat, cell_lon] AS origin FROM dense
    UNION
    SELECT d.cell_lat, d.cell_lon, origin
    FROM reach r JOIN dense d ON abs(d.cell_lat - r.cell_lat) <= 1 AND abs(d.cell_lon - r.cell_lon) <= 1
)
SELECT cell_lat, cell_lon, posts, lowest[1] AS hotspot_lat, lowest[2] AS hotspot_lon,
    count(*) OVER hotspot AS hotspot_cells, (sum(posts) OVER hotspot)::BIGINT AS hotspot_posts
FROM dense JOIN (SELECT cell_lat, cell_lon, min(origin) AS lowest FROM reach GROUP BY ALL) USING (cell_lat, cell_lon)
WINDOW hotspot AS (PARTITION BY lowest)
