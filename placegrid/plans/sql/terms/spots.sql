SELECT * FROM (
    SELECT latitude, longitude FROM nodes
    UNION SELECT latitude, longitude FROM extract_nodes
    UNION SELECT latitude, longitude FROM node_changes
    UNION SELECT latitude, longitude FROM user_positions
) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
