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
placed AS (
    SELECT * FROM timed WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
),
calls AS (
    SELECT DISTINCT trip_id, stop_sequence, stop_id FROM placed
),
positions AS (
    SELECT stop_id, stop_lat AS lat, stop_lon AS lon FROM stops
    WHERE isfinite(stop_lat + stop_lon) AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY stop_lat, stop_lon) = 1
),
legs AS (
    SELECT trip_id, lat, lon, lag(lat) OVER along AS last_lat, lag(lon) OVER along AS last_lon
    FROM calls JOIN positions USING (stop_id)
    WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence, stop_id)
),
distances AS (
    SELECT trip_id,
        sum(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - last_lat) / 2), 2)
            + cos(radians(last_lat)) * cos(radians(lat)) * pow(sin(radians(lon - last_lon) / 2), 2))))) AS distance_km
    FROM legs WHERE last_lat IS NOT NULL GROUP BY trip_id
),
durations AS (
    SELECT trip_id, max(second) - min(second) AS duration_s
    FROM (SELECT trip_id, unnest([arrival_s, departure_s]) AS second FROM placed) GROUP BY trip_id
),
ends AS (
    SELECT trip_id, count(*) AS calls, first(stop_id ORDER BY stop_sequence, stop_id) AS origin_stop,
        last(stop_id ORDER BY stop_sequence, stop_id) AS destination_stop
    FROM calls GROUP BY trip_id
)
SELECT ends.*, duration_s, coalesce(distance_km, 0) AS distance_km
FROM ends JOIN durations USING (trip_id) LEFT JOIN distances USING (trip_id)
