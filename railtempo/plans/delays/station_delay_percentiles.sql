WITH calls AS (
    SELECT * FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id, stop_id
        ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
parents AS (
    SELECT stop_id, min(parent_station) AS parent_station FROM stops GROUP BY stop_id
),
at_stations AS (
    SELECT coalesce(parent_station, stop_id) AS station_id, arrival_delay FROM calls JOIN parents USING (stop_id)
),
covered AS (
    SELECT *, count(*) OVER (PARTITION BY station_id) AS total,
        count(*) OVER (PARTITION BY station_id ORDER BY arrival_delay) AS not_above
    FROM at_stations
)
SELECT station_id, (SELECT min(stop_name) FROM stops WHERE stop_id = station_id) AS station_name, count(*) AS calls,
    min(arrival_delay) FILTER (not_above * 100 >= total * 50) AS p50,
    min(arrival_delay) FILTER (not_above * 100 >= total * 90) AS p90,
    min(arrival_delay) FILTER (not_above * 100 >= total * 99) AS p99
FROM covered GROUP BY station_id
