-- The unlocated posts whose location has a place by now.
SELECT archive_id, subject, p.latitude, p.longitude, p.state_1, p.state_2, p.country, p.state
FROM post_archive a JOIN located_states p ON location_query = user_location
WHERE found AND coalesce(a.latitude, a.longitude, a.state_1, a.state_2, a.country) IS NULL
