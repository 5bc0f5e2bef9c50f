WITH trip_route AS (
    SELECT trip_id, min(route_id) AS route_id FROM trips WHERE route_id IS NOT NULL GROUP BY trip_id
),
entities AS (
    SELECT id AS trip_id, coalesce(trip_update.trip.start_date, strftime(run_date, '%Y%m%d')) AS start_day, feed_ts,
        coalesce(trip_update.trip.schedule_relationship = 3, false) AS cancels,
        coalesce(list_contains([s.schedule_relationship FOR s IN trip_update.stop_time_update], 1), false) AS skips
    FROM feed_entities WHERE trip_update IS NOT NULL
),
runs AS (
    SELECT trip_id, bool_or(is_last AND cancels) AS cancelled, bool_or(NOT is_last AND cancels) AS was_cancelled,
        bool_or(is_last AND skips) AS skipping
    FROM (SELECT *, feed_ts = max(feed_ts) OVER (PARTITION BY trip_id, start_day) AS is_last FROM entities)
    GROUP BY trip_id, start_day
)
SELECT route_id, count(*) AS runs, count(*) FILTER (r.cancelled) AS cancelled,
    count(*) FILTER (NOT r.cancelled AND was_cancelled) AS reinstated,
    count(*) FILTER (NOT r.cancelled AND skipping) AS shortened,
    count(*) FILTER (r.cancelled) / count(*) AS cancel_rate
FROM runs r LEFT JOIN trip_route USING (trip_id) GROUP BY route_id
