WITH fact AS (
    SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay,
        u.recuperation_date, u.run_date AS date
    FROM trip_updates u JOIN trips t ON t.trip_id = u.trip_id
)
SELECT trip_id, route_id, arrival_time, trip_delay, recuperation_date, date FROM fact
