-- Each subject's posts per one-degree cell.
SELECT subject, floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon, count(*) AS posts,
    count(DISTINCT user_id) AS authors, avg(sentiment) AS positive_share
FROM scored_archive JOIN archive_coordinates USING (archive_id)
GROUP BY ALL
