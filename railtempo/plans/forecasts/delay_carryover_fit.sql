WITH trip_route AS (
    SELECT trip_id, min(route_id) AS route_id FROM trips WHERE route_id IS NOT NULL GROUP BY trip_id
),
reports AS (
    SELECT * FROM trip_updates WHERE arrival_time IS NOT NULL AND abs(arrival_delay) <= 21600
    QUALIFY recuperation_date = max(recuperation_date) OVER (PARTITION BY run_date, trip_id)
),
runs AS (
    SELECT trip_id, first(arrival_delay ORDER BY arrival_time, arrival_delay DESC) AS x,
        first(arrival_delay ORDER BY arrival_time DESC, arrival_delay DESC) AS y
    FROM reports GROUP BY run_date, trip_id HAVING min(arrival_time) < max(arrival_time)
),
moments AS (
    SELECT route_id, count(*) AS runs, avg(x) AS mean_x, avg(y) AS mean_y,
        nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
        nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
        (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
    FROM runs JOIN trip_route USING (trip_id) GROUP BY route_id
)
SELECT route_id, runs, xy / xx AS slope, mean_y - xy / xx * mean_x AS intercept, xy * xy / (xx * yy) AS r_squared
FROM moments
