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
dated AS (
    SELECT service_date, trip_id, stop_sequence, stop_id,
        day_start + to_seconds(arrival_s) AS arrival_utc, day_start + to_seconds(departure_s) AS departure_utc
    FROM timed JOIN (
        SELECT *,
            timezone('UTC', timezone('Europe/Paris', service_date + INTERVAL 12 HOUR)) - INTERVAL 12 HOUR AS day_start
        FROM running) USING (trip_id)
)
SELECT DISTINCT * FROM dated
