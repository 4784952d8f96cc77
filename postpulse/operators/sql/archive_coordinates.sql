-- The archived posts whose coordinates are plain decimals within range.
SELECT archive_id, try_cast(latitude AS DECIMAL(34, 30)) AS lat, try_cast(longitude AS DECIMAL(34, 30)) AS lon
FROM post_archive
WHERE regexp_full_match(latitude, '-?\d+(\.\d+)?') AND regexp_full_match(longitude, '-?\d+(\.\d+)?')
    AND abs(lat) <= 90 AND abs(lon) <= 180
