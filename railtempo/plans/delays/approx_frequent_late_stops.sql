WITH counted AS (
    SELECT stop_id, count(*) AS late_updates, (sum(count(*)) OVER ())::BIGINT AS total_late
    FROM trip_updates WHERE arrival_time IS NOT NULL AND arrival_delay > 300 GROUP BY stop_id
)
SELECT * FROM counted WHERE late_updates * 500 >= total_late
