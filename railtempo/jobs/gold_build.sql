WITH fact AS (
    SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay,
        u.recuperation_date, u.run_date AS date
    FROM trip_updates u JOIN trips t ON t.trip_id = u.trip_id
),
last_day AS (
    SELECT max(run_date) AS date FROM trip_updates
),
day_fact AS (
    SELECT * FROM fact WHERE date = (SELECT date FROM last_day)
),
final_routes AS (
    SELECT DISTINCT route_id
    FROM (SELECT * FROM day_fact QUALIFY arrival_time = max(arrival_time) OVER (PARTITION BY trip_id))
),
models AS (
    SELECT 'dim_trips' AS model, count(*) AS row_count, 0 AS failed_tests FROM trips
    UNION ALL
    SELECT 'dim_routes', count(*),
        (count(route_id) > count(DISTINCT route_id))::INT + (count(route_id) < count(*))::INT
        + 2 * (count(route_long_name) < count(*))::INT
    FROM routes
    UNION ALL SELECT 'fact_train_trips', count(*), 0 FROM day_fact
    UNION ALL SELECT 'train_delay', count(*), 0 FROM final_routes
)
SELECT model, (SELECT date FROM last_day) AS date, row_count, failed_tests FROM models
