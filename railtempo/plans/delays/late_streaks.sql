WITH runs AS (
    SELECT run_date, trip_id, arrival_delay AS final_delay FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
numbered AS (
    SELECT *, max(run_date) OVER (PARTITION BY trip_id) AS last_run,
        row_number() OVER (PARTITION BY trip_id ORDER BY run_date)
        - row_number() OVER (PARTITION BY trip_id, final_delay > 300 ORDER BY run_date) AS island
    FROM runs
)
SELECT trip_id, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS runs,
    sum(final_delay)::BIGINT AS total_delay, max(run_date) = max(last_run) AS ongoing
FROM numbered WHERE final_delay > 300 GROUP BY trip_id, island HAVING count(*) >= 3
