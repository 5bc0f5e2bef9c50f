WITH spellings AS (
    SELECT translate(trim(trip_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose_id
    FROM trips WHERE trip_id IS NOT NULL
),
judged AS (
    SELECT run_date, trip_id,
        (SELECT count(*) FROM trips t WHERE t.trip_id = u.trip_id) AS pairs,
        (SELECT count(*) FROM trips t ANTI JOIN routes r USING (route_id) WHERE t.trip_id = u.trip_id) AS unrouted,
        translate(trim(trip_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            IN (SELECT loose_id FROM spellings) AS near
    FROM trip_updates u
)
SELECT run_date, count(*) AS update_rows, count(*) FILTER (pairs = 0) AS unmatched_rows,
    count(DISTINCT trip_id) FILTER (pairs = 0) AS unmatched_trips,
    count(*) FILTER (pairs = 0 AND near) AS near_miss_rows, sum(pairs)::BIGINT AS fact_rows,
    sum(greatest(pairs - 1, 0))::BIGINT AS extra_rows, sum(unrouted)::BIGINT AS unrouted_rows
FROM judged GROUP BY run_date
