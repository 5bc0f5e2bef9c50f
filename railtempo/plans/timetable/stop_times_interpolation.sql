WITH timed AS (
    SELECT *, list_transform([arrival_time, departure_time], lambda t:
        CASE WHEN regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN split_part(t, ':', 1)::DOUBLE * 3600 + split_part(t, ':', 2)::INT * 60 + split_part(t, ':', 3)::INT
        END) AS seconds
    FROM stop_times WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
),
calls AS (
    SELECT trip_id, stop_sequence, stop_id,
        coalesce(min(seconds[1]), min(seconds[2])) AS arrives, coalesce(min(seconds[2]), min(seconds[1])) AS departs,
        min(shape_dist_traveled) FILTER (isfinite(shape_dist_traveled)) AS km,
        row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_id) AS place
    FROM timed GROUP BY trip_id, stop_sequence, stop_id
),
given AS (
    SELECT * FROM calls WHERE arrives IS NOT NULL
),
filled AS (
    SELECT c.*, b.departs + (a.arrives - b.departs) * CASE WHEN b.km < c.km AND c.km < a.km
        THEN (c.km - b.km) / (a.km - b.km) ELSE (c.place - b.place) / (a.place - b.place) END AS guess
    FROM calls c
    ASOF LEFT JOIN given b ON b.trip_id = c.trip_id AND b.place < c.place
    ASOF LEFT JOIN given a ON a.trip_id = c.trip_id AND a.place > c.place
)
SELECT trip_id, stop_sequence, stop_id, coalesce(arrives, guess) AS arrival_s, coalesce(departs, guess) AS departure_s,
    CASE WHEN arrives IS NOT NULL THEN 'given' WHEN guess IS NOT NULL THEN 'interpolated' ELSE 'unknown' END AS source
FROM filled
