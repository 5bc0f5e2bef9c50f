WITH stop_updates AS (
    SELECT id, feed_ts, run_date, unnest(trip_update.stop_time_update) AS stop FROM feed_entities
)
SELECT route_long_name, count(*) AS updates, avg(coalesce(stop.arrival.delay, 0)) AS mean_trip_delay
FROM stop_updates JOIN trips ON trip_id = id JOIN routes USING (route_id) GROUP BY route_long_name
