WITH announced AS (
    SELECT run_date, trip_id, stop_id, recuperation_date, max(arrival_delay) AS arrival_delay
    FROM trip_updates WHERE arrival_time IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *,
        lag(arrival_delay) OVER (PARTITION BY run_date, trip_id, stop_id ORDER BY recuperation_date) AS previous_delay
    FROM announced
)
SELECT *, lead(recuperation_date) OVER (PARTITION BY run_date, trip_id, stop_id ORDER BY recuperation_date)
    AS valid_until
FROM compared WHERE previous_delay IS DISTINCT FROM arrival_delay
