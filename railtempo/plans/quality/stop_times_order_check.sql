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
judged AS (
    SELECT trip_id,
        (arrival_time IS NOT NULL AND arrival_s IS NULL) OR (departure_time IS NOT NULL AND departure_s IS NULL)
            AS malformed,
        stop_sequence IS NULL OR count(*) OVER (PARTITION BY trip_id, stop_sequence) > 1 AS unordered,
        departure_s < arrival_s AS negative,
        EXISTS (
            SELECT 1 FROM timed e
            WHERE e.trip_id = t.trip_id AND e.stop_sequence < t.stop_sequence AND e.departure_s > t.arrival_s
        ) AS backward
    FROM timed t WHERE trip_id IS NOT NULL
)
SELECT trip_id, count(*) FILTER (malformed) AS malformed_rows, count(*) FILTER (unordered) AS unordered_rows,
    count(*) FILTER (negative) AS negative_dwells, count(*) FILTER (backward) AS backward_rows
FROM judged GROUP BY trip_id HAVING bool_or(malformed OR unordered OR negative OR backward)
