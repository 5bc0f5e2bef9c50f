WITH calls AS (
    SELECT * FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id, stop_id
        ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
arrivals AS (
    SELECT *, arrival_time - to_seconds(arrival_delay) AS due FROM calls
),
departures AS (
    SELECT trip_id, stop_id, departure_time, departure_time - to_seconds(departure_delay) AS due
    FROM trip_updates WHERE departure_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id, stop_id
        ORDER BY recuperation_date DESC, departure_time DESC, departure_delay DESC) = 1
),
links AS (
    SELECT from_stop_id, to_stop_id, to_seconds(coalesce(max(min_transfer_time), 0)) AS needed
    FROM transfers GROUP BY from_stop_id, to_stop_id HAVING count(*) FILTER (transfer_type = 3) = 0
),
connections AS (
    SELECT from_stop_id, to_stop_id, d.departure_time < a.arrival_time + needed AS is_missed
    FROM arrivals a JOIN links ON from_stop_id = a.stop_id
    JOIN departures d ON d.stop_id = to_stop_id AND d.trip_id <> a.trip_id
        AND d.due BETWEEN a.due + needed AND a.due + INTERVAL 3600 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY a.run_date, a.trip_id, from_stop_id, to_stop_id ORDER BY d.due, d.departure_time) = 1
)
SELECT from_stop_id, to_stop_id, count(*) AS connections, count(*) FILTER (is_missed) AS missed,
    count(*) FILTER (is_missed) / count(*) AS missed_share
FROM connections GROUP BY from_stop_id, to_stop_id
