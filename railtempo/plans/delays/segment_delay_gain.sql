WITH last_snapshot AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM trip_updates
        QUALIFY recuperation_date = max(recuperation_date) OVER (PARTITION BY run_date, trip_id))
),
steps AS (
    SELECT stop_id AS from_stop, departure_time, lead(stop_id) OVER along AS to_stop,
        lead(arrival_time) OVER along AS next_arrival, lead(arrival_delay) OVER along - departure_delay AS gain
    FROM last_snapshot WHERE coalesce(arrival_time, departure_time) IS NOT NULL
    WINDOW along AS (
        PARTITION BY run_date, trip_id
        ORDER BY coalesce(arrival_time, departure_time), stop_id, departure_time NULLS FIRST, departure_delay,
            arrival_time NULLS FIRST, arrival_delay)
)
SELECT from_stop, to_stop, count(*) AS passages, sum(gain)::BIGINT AS total_gain, avg(gain) AS mean_gain,
    max(gain) AS max_gain
FROM steps WHERE from_stop <> to_stop AND departure_time IS NOT NULL AND next_arrival IS NOT NULL
GROUP BY from_stop, to_stop
