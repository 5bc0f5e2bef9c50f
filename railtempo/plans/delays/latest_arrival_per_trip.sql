WITH fact AS (
    SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay,
        u.recuperation_date, u.run_date AS date
    FROM trip_updates u JOIN trips t ON t.trip_id = u.trip_id
)
SELECT trip_id, latest_arrival, count(*) FILTER (arrival_time = latest_arrival) AS tied_rows,
    avg(trip_delay) FILTER (arrival_time = latest_arrival) AS mean_delay
FROM (SELECT *, max(arrival_time) OVER (PARTITION BY trip_id) AS latest_arrival FROM fact)
GROUP BY trip_id, latest_arrival
