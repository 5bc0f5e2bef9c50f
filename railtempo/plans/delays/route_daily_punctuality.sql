WITH runs AS (
    SELECT run_date, trip_id, arrival_delay AS final_delay FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
trip_route AS (
    SELECT trip_id, min(route_id) AS route_id FROM trips WHERE route_id IS NOT NULL GROUP BY trip_id
)
SELECT run_date, route_id, count(*) AS runs, count(*) FILTER (final_delay <= 300) AS on_time_runs,
    count(*) FILTER (final_delay <= 300) / count(*) AS punctuality, avg(final_delay) AS mean_final_delay,
    max(final_delay) AS max_final_delay
FROM runs JOIN trip_route USING (trip_id) GROUP BY run_date, route_id
