WITH calls AS (
    SELECT * FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id, stop_id
        ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
late AS (
    SELECT *, coalesce(
        arrival_time > lag(arrival_time) OVER (PARTITION BY stop_id ORDER BY arrival_time) + INTERVAL 3600 SECOND,
        true) AS opens
    FROM calls WHERE arrival_delay > 300 AND stop_id <> ''
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY stop_id ORDER BY arrival_time) AS episode FROM late
)
SELECT stop_id, min(arrival_time) AS started_at, max(arrival_time) AS ended_at, count(*) AS calls,
    count(DISTINCT trip_id) AS trip_count, max(arrival_delay) AS max_delay
FROM numbered GROUP BY stop_id, episode HAVING trip_count >= 2
