WITH fact AS (
    SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay,
        u.recuperation_date, u.run_date AS date
    FROM trip_updates u JOIN trips t ON t.trip_id = u.trip_id
),
dim_routes AS (
    SELECT route_id, route_short_name, route_long_name,
        split_part(route_long_name, ' - ', 1) AS terminal_station_1,
        split_part(route_long_name, ' - ', 2) AS terminal_station_2
    FROM routes
)
SELECT least(terminal_station_1, terminal_station_2) AS station_a,
    greatest(terminal_station_1, terminal_station_2) AS station_b,
    count(DISTINCT route_id) AS route_count, count(*) AS updates, avg(trip_delay) AS mean_delay
FROM fact JOIN dim_routes USING (route_id)
WHERE terminal_station_1 <> '' AND terminal_station_2 <> ''
GROUP BY station_a, station_b
