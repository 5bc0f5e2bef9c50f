WITH calls AS (
    SELECT * FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id, stop_id
        ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
due AS (
    SELECT arrival_delay, timezone('Europe/Paris', timezone('UTC', arrival_time - to_seconds(arrival_delay))) AS clock
    FROM calls
)
SELECT isodow(clock)::INT AS weekday, hour(clock)::INT AS local_hour, count(*) AS calls,
    avg(arrival_delay) AS mean_delay, count(*) FILTER (arrival_delay > 300) / count(*) AS late_share
FROM due GROUP BY weekday, local_hour
