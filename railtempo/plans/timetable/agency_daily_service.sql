WITH running AS (
    SELECT DISTINCT t.trip_id, c.date AS service_date
    FROM trips t JOIN calendar_dates c ON c.service_id = t.service_id
    WHERE t.trip_id IS NOT NULL AND c.date IS NOT NULL AND c.exception_type = 1 AND NOT EXISTS (
        SELECT 1 FROM calendar_dates x WHERE x.service_id = c.service_id AND x.date = c.date AND x.exception_type = 2)
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
            split_part(arrival_time, ':', 1)::BIGINT * 3600 + split_part(arrival_time, ':', 2)::BIGINT * 60
            + split_part(arrival_time, ':', 3)::BIGINT END AS arrival_s,
        CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
            split_part(departure_time, ':', 1)::BIGINT * 3600 + split_part(departure_time, ':', 2)::BIGINT * 60
            + split_part(departure_time, ':', 3)::BIGINT END AS departure_s
    FROM stop_times
),
trip_route AS (
    SELECT trip_id, min(route_id) AS route_id FROM trips WHERE route_id IS NOT NULL GROUP BY trip_id
),
days AS (
    SELECT unnest(generate_series(min(feed_start_date), max(feed_end_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM feed_info
),
operators AS (
    SELECT agency_id, min(agency_name) AS agency_name FROM agency WHERE agency_id IS NOT NULL GROUP BY agency_id
),
durations AS (
    SELECT trip_id, max(second) - min(second) AS duration
    FROM (SELECT trip_id, unnest([arrival_s, departure_s]) AS second FROM timed) GROUP BY trip_id
),
operated AS (
    SELECT agency_id, service_date, trip_id, route_id, duration
    FROM running JOIN trip_route USING (trip_id)
    JOIN (SELECT route_id, min(agency_id) AS agency_id FROM routes GROUP BY route_id) USING (route_id)
    LEFT JOIN durations USING (trip_id)
)
SELECT agency_id, service_date, agency_name, count(trip_id) AS trip_count, count(DISTINCT route_id) AS route_count,
    coalesce(sum(duration), 0)::BIGINT AS service_seconds
FROM (SELECT * FROM operators, days) LEFT JOIN operated USING (agency_id, service_date)
GROUP BY agency_id, service_date, agency_name
