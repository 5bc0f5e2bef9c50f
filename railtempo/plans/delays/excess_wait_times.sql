WITH calls AS (
    SELECT trip_id, stop_id, floor(epoch(departure_time)) AS real_s, real_s - departure_delay AS planned_s,
        departure_time - to_seconds(departure_delay) AS due, timezone('Europe/Paris', timezone('UTC', due))::DATE AS day
    FROM trip_updates WHERE departure_time IS NOT NULL AND abs(departure_delay) <= 21600 AND stop_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, stop_id, due
        ORDER BY recuperation_date DESC, departure_time DESC, departure_delay DESC) = 1
),
lines AS (
    SELECT DISTINCT trip_id, route_id, direction_id FROM trips WHERE route_id IS NOT NULL
),
headways AS (
    SELECT route_id, direction_id, stop_id,
        planned_s - lag(planned_s) OVER (service ORDER BY planned_s) AS planned,
        real_s - lag(real_s) OVER (service ORDER BY real_s) AS actual
    FROM calls JOIN lines USING (trip_id)
    WINDOW service AS (PARTITION BY route_id, direction_id, stop_id, day)
)
SELECT route_id, direction_id, stop_id, sum(planned * planned) / (2 * sum(planned)) AS planned_wait_s,
    sum(actual * actual) / (2 * sum(actual)) AS real_wait_s, real_wait_s - planned_wait_s AS excess_wait_s
FROM headways GROUP BY route_id, direction_id, stop_id HAVING sum(planned) > 0 AND sum(actual) > 0
