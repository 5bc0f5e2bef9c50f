WITH running AS (
    SELECT DISTINCT t.trip_id, c.date AS service_date
    FROM trips t JOIN calendar_dates c ON c.service_id = t.service_id
    WHERE t.trip_id IS NOT NULL AND c.date IS NOT NULL AND c.exception_type = 1 AND NOT EXISTS (
        SELECT 1 FROM calendar_dates x WHERE x.service_id = c.service_id AND x.date = c.date AND x.exception_type = 2)
),
trip_route AS (
    SELECT trip_id, min(route_id) AS route_id FROM trips WHERE route_id IS NOT NULL GROUP BY trip_id
),
planned AS (
    SELECT service_date, route_id,
        EXISTS (SELECT 1 FROM trip_updates u WHERE u.trip_id = r.trip_id AND u.run_date = r.service_date) AS reported
    FROM running r LEFT JOIN trip_route USING (trip_id)
    WHERE service_date BETWEEN (SELECT min(run_date) FROM trip_updates) AND (SELECT max(run_date) FROM trip_updates)
)
SELECT service_date, route_id, count(*) AS planned_trips, count(*) FILTER (reported) AS reported_trips,
    count(*) FILTER (reported) / count(*) AS coverage
FROM planned GROUP BY service_date, route_id
