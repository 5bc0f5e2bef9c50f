WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
            split_part(arrival_time, ':', 1)::BIGINT * 3600 + split_part(arrival_time, ':', 2)::BIGINT * 60
            + split_part(arrival_time, ':', 3)::BIGINT END AS arrival_s,
        CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
            split_part(departure_time, ':', 1)::BIGINT * 3600 + split_part(departure_time, ':', 2)::BIGINT * 60
            + split_part(departure_time, ':', 3)::BIGINT END AS departure_s
    FROM stop_times
),
parents AS (
    SELECT stop_id, min(parent_station) AS parent_station FROM stops GROUP BY stop_id
),
calls AS (
    SELECT *, coalesce(parent_station, stop_id) AS station FROM timed LEFT JOIN parents USING (stop_id)
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
)
SELECT a.station AS from_station, b.station AS to_station, count(DISTINCT a.trip_id) AS trip_count,
    min(b.arrival_s - a.departure_s) AS fastest_s
FROM calls a JOIN calls b ON b.trip_id = a.trip_id AND b.stop_sequence > a.stop_sequence
WHERE a.station <> b.station AND b.arrival_s >= a.departure_s
    AND a.pickup_type IS DISTINCT FROM 1 AND b.drop_off_type IS DISTINCT FROM 1
GROUP BY ALL
