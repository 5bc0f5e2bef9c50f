WITH named AS (
    SELECT route_id, route_short_name, route_long_name FROM routes
)
SELECT 'unique_route_id' AS test_name, * FROM named
WHERE route_id IN (SELECT route_id FROM named GROUP BY route_id HAVING count(*) > 1)
UNION ALL SELECT 'not_null_route_id', * FROM named WHERE route_id IS NULL
UNION ALL SELECT 'not_null_terminal_station_1', * FROM named WHERE route_long_name IS NULL
UNION ALL SELECT 'not_null_terminal_station_2', * FROM named WHERE route_long_name IS NULL
