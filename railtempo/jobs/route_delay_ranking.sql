WITH fact AS (
    SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay,
        u.recuperation_date, u.run_date AS date
    FROM trip_updates u JOIN trips t ON t.trip_id = u.trip_id
),
means AS (
    SELECT route_long_name, sum(trip_delay)::DOUBLE / count(*) AS mean_trip_delay
    FROM fact JOIN routes USING (route_id) GROUP BY route_long_name
)
SELECT *, rank() OVER (ORDER BY mean_trip_delay DESC) AS position FROM means ORDER BY position
