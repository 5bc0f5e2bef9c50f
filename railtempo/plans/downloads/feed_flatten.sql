WITH stop_updates AS (
    SELECT id, feed_ts, run_date, unnest(trip_update.stop_time_update) AS stop FROM feed_entities
)
SELECT id AS trip_id, coalesce(stop.stop_id, '') AS stop_id,
    make_timestamp(nullif(stop.departure.time, 0) * 1000000) AS departure_time,
    coalesce(stop.departure.delay, 0)::BIGINT AS departure_delay,
    make_timestamp(nullif(stop.arrival.time, 0) * 1000000) AS arrival_time,
    coalesce(stop.arrival.delay, 0)::BIGINT AS arrival_delay,
    make_timestamp(feed_ts * 1000000) AS recuperation_date, run_date
FROM stop_updates
