WITH judged AS (
    SELECT *, CASE
        WHEN recuperation_date = TIMESTAMP '1970-01-01 00:00:00' THEN 'no_feed_time'
        WHEN stop_id = '' THEN 'no_stop'
        WHEN NOT EXISTS (SELECT 1 FROM stops s WHERE s.stop_id = u.stop_id) THEN 'unknown_stop'
        WHEN abs(arrival_delay) > 21600 OR abs(departure_delay) > 21600 THEN 'wild_delay'
        WHEN departure_time < arrival_time THEN 'departs_before_arrival'
    END AS reason
    FROM trip_updates u
)
SELECT * FROM judged WHERE reason IS NOT NULL
