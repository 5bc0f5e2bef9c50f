WITH runs AS (
    SELECT run_date, trip_id, arrival_delay AS final_delay FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
trip_route AS (
    SELECT trip_id, min(route_id) AS route_id FROM trips WHERE route_id IS NOT NULL GROUP BY trip_id
),
route_name AS (
    SELECT route_id, min(route_long_name) AS route_long_name FROM routes GROUP BY route_id
)
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY final_delay DESC, trip_id))::INT AS position,
    trip_id, final_delay, route_id, route_long_name
FROM runs LEFT JOIN trip_route USING (trip_id) LEFT JOIN route_name USING (route_id)
QUALIFY position <= 10
