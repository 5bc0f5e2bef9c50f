WITH calls AS (
    SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
),
patterns AS (
    SELECT trip_id, string_agg(stop_id, '>' ORDER BY stop_sequence, stop_id) AS pattern FROM calls GROUP BY trip_id
),
counted AS (
    SELECT route_id, direction_id, pattern, count(DISTINCT trip_id) AS trip_count
    FROM trips JOIN patterns USING (trip_id) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY route_id, direction_id ORDER BY trip_count DESC, pattern) = 1 AS is_main
FROM counted
