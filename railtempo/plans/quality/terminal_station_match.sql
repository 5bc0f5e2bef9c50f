WITH dim_routes AS (
    SELECT route_id, route_short_name, route_long_name,
        split_part(route_long_name, ' - ', 1) AS terminal_station_1,
        split_part(route_long_name, ' - ', 2) AS terminal_station_2
    FROM routes
),
terminals AS (
    SELECT terminal_name,
        trim(regexp_replace(lower(strip_accents(terminal_name)), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS folded
    FROM (SELECT terminal_station_1 AS terminal_name FROM dim_routes UNION SELECT terminal_station_2 FROM dim_routes)
    WHERE terminal_name <> ''
),
stations AS (
    SELECT stop_id, trim(regexp_replace(lower(strip_accents(stop_name)), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS folded
    FROM stops WHERE location_type = 1
)
SELECT terminal_name, count(DISTINCT stop_id) AS matches, min(stop_id) AS station_id
FROM terminals t LEFT JOIN stations s ON s.folded = t.folded AND t.folded <> ''
GROUP BY terminal_name
