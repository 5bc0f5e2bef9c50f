WITH trip_route AS (
    SELECT trip_id, min(route_id) AS route_id FROM trips WHERE route_id IS NOT NULL GROUP BY trip_id
),
in_periods AS (
    SELECT trip_id, arrival_delay, date_trunc('hour', recuperation_date) - to_hours(unnest([0, 1, 2])) AS period_start
    FROM trip_updates WHERE arrival_time IS NOT NULL AND recuperation_date <> TIMESTAMP '1970-01-01 00:00:00'
)
SELECT period_start, route_id, count(*) AS updates, count(*) FILTER (arrival_delay > 300) AS late_updates,
    avg(arrival_delay) AS mean_delay, max(arrival_delay) AS max_delay
FROM in_periods JOIN trip_route USING (trip_id) GROUP BY period_start, route_id
