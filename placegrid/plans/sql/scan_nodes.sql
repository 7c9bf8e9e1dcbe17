SELECT id, latitude, longitude, coalesce(len(tags), 0)::INT AS tag_count FROM nodes
