SELECT 'repeated' AS problem, 'trips.trip_id' AS field, trip_id AS value, count(*) AS row_count
FROM trips WHERE trip_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'repeated' AS problem, 'routes.route_id' AS field, route_id AS value, count(*) AS row_count
FROM routes WHERE route_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'repeated' AS problem, 'stops.stop_id' AS field, stop_id AS value, count(*) AS row_count
FROM stops WHERE stop_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'repeated' AS problem, 'agency.agency_id' AS field, agency_id AS value, count(*) AS row_count
FROM agency WHERE agency_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'dangling', 'trips.route_id', a.route_id, count(*)
FROM trips a ANTI JOIN routes b ON b.route_id = a.route_id
WHERE a.route_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dangling', 'trips.service_id', a.service_id, count(*)
FROM trips a ANTI JOIN calendar_dates b ON b.service_id = a.service_id
WHERE a.service_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dangling', 'routes.agency_id', a.agency_id, count(*)
FROM routes a ANTI JOIN agency b ON b.agency_id = a.agency_id
WHERE a.agency_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dangling', 'stop_times.trip_id', a.trip_id, count(*)
FROM stop_times a ANTI JOIN trips b ON b.trip_id = a.trip_id
WHERE a.trip_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dangling', 'stop_times.stop_id', a.stop_id, count(*)
FROM stop_times a ANTI JOIN stops b ON b.stop_id = a.stop_id
WHERE a.stop_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dangling', 'stops.parent_station', a.parent_station, count(*)
FROM stops a ANTI JOIN stops b ON b.stop_id = a.parent_station
WHERE a.parent_station IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dangling', 'transfers.from_stop_id', a.from_stop_id, count(*)
FROM transfers a ANTI JOIN stops b ON b.stop_id = a.from_stop_id
WHERE a.from_stop_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dangling', 'transfers.to_stop_id', a.to_stop_id, count(*)
FROM transfers a ANTI JOIN stops b ON b.stop_id = a.to_stop_id
WHERE a.to_stop_id IS NOT NULL GROUP BY ALL
