WITH last_snapshot AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM trip_updates
        QUALIFY recuperation_date = max(recuperation_date) OVER (PARTITION BY run_date, trip_id))
),
runs AS (
    SELECT least(min(arrival_time), min(departure_time)) AS begins,
        greatest(max(arrival_time), max(departure_time)) AS ends, bool_or(arrival_delay > 300) AS delayed
    FROM last_snapshot GROUP BY run_date, trip_id
),
ticks AS (
    SELECT *, unnest(generate_series(date_trunc('hour', begins), ends, INTERVAL 15 MINUTE)) AS instant FROM runs
)
SELECT instant, count(*) AS runs, count(*) FILTER (delayed) AS delayed_runs
FROM ticks WHERE instant >= begins AND instant < ends GROUP BY instant
