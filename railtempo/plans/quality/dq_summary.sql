WITH dim_routes AS (
    SELECT route_id, route_short_name, route_long_name,
        split_part(route_long_name, ' - ', 1) AS terminal_station_1,
        split_part(route_long_name, ' - ', 2) AS terminal_station_2
    FROM routes
),
counted AS (
    SELECT 'unique_route_id' AS test_name, count(*) AS failures
    FROM (SELECT route_id FROM dim_routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_route_id', count(*) FROM dim_routes WHERE route_id IS NULL
    UNION ALL SELECT 'not_null_terminal_station_1', count(*) FROM routes WHERE route_long_name IS NULL
    UNION ALL SELECT 'not_null_terminal_station_2', count(*) FROM routes WHERE route_long_name IS NULL
)
SELECT test_name, failures, failures = 0 AS passed FROM counted
