WITH fact AS (
    SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay,
        u.recuperation_date, u.run_date AS date
    FROM trip_updates u JOIN trips t ON t.trip_id = u.trip_id
),
rewritten AS (
    SELECT DISTINCT trip_id, route_id, arrival_time, trip_delay, recuperation_date, date
    FROM fact WHERE date = (SELECT max(date) FROM fact)
),
stored AS (
    SELECT 'day' AS write_mode, date, trip_delay FROM fact WHERE date < (SELECT max(date) FROM fact)
    UNION ALL SELECT 'day', date, trip_delay FROM rewritten
    UNION ALL SELECT 'table', date, trip_delay FROM rewritten
)
SELECT write_mode, date, count(*) AS row_count, sum(trip_delay)::BIGINT AS delay_sum FROM stored GROUP BY ALL
