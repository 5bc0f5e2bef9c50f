WITH fact AS (
    SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay,
        u.recuperation_date, u.run_date AS date
    FROM trip_updates u JOIN trips t ON t.trip_id = u.trip_id
),
operated AS (
    SELECT * FROM fact
    LEFT JOIN (SELECT route_id, min(agency_id) AS agency_id FROM routes GROUP BY route_id) USING (route_id)
)
SELECT CASE grouping(agency_id, route_id, direction_id)
        WHEN 7 THEN 'total' WHEN 3 THEN 'agency' WHEN 1 THEN 'route' ELSE 'direction' END AS level,
    agency_id, route_id, direction_id, count(*) AS updates, count(DISTINCT trip_id) AS trip_count,
    avg(trip_delay) AS mean_delay, avg(trip_delay) FILTER (arrival_time IS NOT NULL) AS mean_timed_delay
FROM operated GROUP BY ROLLUP (agency_id, route_id, direction_id) HAVING count(*) > 0
