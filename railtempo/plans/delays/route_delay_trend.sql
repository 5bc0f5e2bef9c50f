WITH fact AS (
    SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay,
        u.recuperation_date, u.run_date AS date
    FROM trip_updates u JOIN trips t ON t.trip_id = u.trip_id
),
days AS (
    SELECT route_id, date, count(*) AS updates, sum(trip_delay) AS total FROM fact
    WHERE route_id IS NOT NULL GROUP BY ALL
)
SELECT d.route_id, d.date AS run_date, d.updates, d.total / d.updates AS day_mean,
    sum(e.total) FILTER (d.date - e.date <= 6) / sum(e.updates) FILTER (d.date - e.date <= 6) AS week_mean,
    sum(e.total) FILTER (d.date - e.date >= 7) / sum(e.updates) FILTER (d.date - e.date >= 7) AS previous_week_mean
FROM days d JOIN days e ON e.route_id = d.route_id AND d.date - e.date BETWEEN 0 AND 13
GROUP BY d.route_id, d.date, d.updates, d.total
