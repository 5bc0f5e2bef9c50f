WITH runs AS (
    SELECT run_date, trip_id, arrival_delay AS final_delay FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
trip_route AS (
    SELECT trip_id, min(route_id) AS route_id FROM trips WHERE route_id IS NOT NULL GROUP BY trip_id
),
days AS (
    SELECT route_id, run_date, avg(final_delay) AS day_mean FROM runs JOIN trip_route USING (trip_id) GROUP BY ALL
),
usual AS (
    SELECT route_id, median(day_mean) AS usual_delay FROM days GROUP BY route_id HAVING count(*) >= 10
),
spreads AS (
    SELECT route_id, usual_delay, greatest(median(abs(day_mean - usual_delay)), 60) AS spread
    FROM days JOIN usual USING (route_id) GROUP BY route_id, usual_delay
)
SELECT route_id, run_date, day_mean, usual_delay, (day_mean - usual_delay) / spread AS score
FROM days JOIN spreads USING (route_id) WHERE score > 5
