WITH RECURSIVE calls AS (
    SELECT * FROM trip_updates WHERE arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id, stop_id
        ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
),
late AS (
    SELECT * FROM calls WHERE arrival_delay > 300 AND stop_id <> ''
),
onsets AS (
    SELECT * FROM late QUALIFY row_number() OVER (PARTITION BY run_date, trip_id ORDER BY arrival_time, stop_id) = 1
),
links AS (
    SELECT o.run_date, o.trip_id, p.run_date AS parent_date, p.trip_id AS parent_trip
    FROM onsets o LEFT JOIN late p ON p.stop_id = o.stop_id
        AND p.arrival_time BETWEEN o.arrival_time - INTERVAL 1800 SECOND AND o.arrival_time - INTERVAL 1 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY o.run_date, o.trip_id ORDER BY p.arrival_time DESC, p.run_date, p.trip_id) = 1
),
chains AS (
    SELECT run_date, trip_id, run_date AS root_run_date, trip_id AS root_trip_id, 0::BIGINT AS depth
    FROM links WHERE parent_trip IS NULL
    UNION ALL
    SELECT l.run_date, l.trip_id, root_run_date, root_trip_id, depth + 1
    FROM chains c JOIN links l ON l.parent_date = c.run_date AND l.parent_trip = c.trip_id
)
SELECT * FROM chains
