SELECT trip_id, stop_id, departure_time, departure_delay, arrival_time, arrival_delay, recuperation_date,
    min(run_date) OVER (PARTITION BY trip_id, stop_id) AS first_run_date
FROM trip_updates
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_id
    ORDER BY recuperation_date DESC, arrival_time DESC NULLS LAST, departure_time DESC NULLS LAST,
        arrival_delay DESC, departure_delay DESC) = 1
