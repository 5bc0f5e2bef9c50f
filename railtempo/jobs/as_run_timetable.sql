WITH runs AS (
    SELECT DISTINCT trip_id, date AS service_date
    FROM trips JOIN (
        SELECT service_id, date FROM calendar_dates WHERE date IS NOT NULL GROUP BY ALL
        HAVING count(*) FILTER (exception_type = 1) > 0 AND count(*) FILTER (exception_type = 2) = 0
    ) USING (service_id)
),
written AS (
    SELECT trip_id, stop_sequence, stop_id, unnest(['arrival', 'departure']) AS event,
        unnest([arrival_time, departure_time]) AS t
    FROM stop_times WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL
),
planned AS (
    SELECT service_date, trip_id, stop_sequence, stop_id, event,
        timezone('UTC', timezone('Europe/Paris', service_date + TIME '12:00')) + to_seconds(min(
            split_part(t, ':', 1)::INT * 3600 + split_part(t, ':', 2)::INT * 60 + split_part(t, ':', 3)::INT
        ) - 43200) AS planned_time
    FROM written JOIN runs USING (trip_id) WHERE regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
    GROUP BY service_date, trip_id, stop_sequence, stop_id, event
),
reports AS (
    SELECT DISTINCT * FROM (
        SELECT trip_id, stop_id, recuperation_date, unnest(['arrival', 'departure']) AS event,
            unnest([arrival_time, departure_time]) AS time, unnest([arrival_delay, departure_delay]) AS delay
        FROM trip_updates
    ) WHERE time IS NOT NULL AND delay BETWEEN -21600 AND 21600
),
matched AS (
    SELECT *, abs(epoch_us(time) - delay * 1000000 - epoch_us(planned_time)) AS away
    FROM reports JOIN planned USING (trip_id, stop_id, event) WHERE away <= 21600000000
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, stop_id, event, recuperation_date, time, delay
        ORDER BY away, planned_time, stop_sequence) = 1
),
events AS (
    SELECT *, date_sub('second', planned_time, reported) AS own, last_value(own IGNORE NULLS) OVER (
        PARTITION BY service_date, trip_id ORDER BY stop_sequence, stop_id, event) AS delay_s
    FROM planned SEMI JOIN matched USING (service_date, trip_id)
    LEFT JOIN (
        SELECT service_date, trip_id, stop_sequence, stop_id, event, max_by(time, (recuperation_date, time)) AS reported
        FROM matched GROUP BY ALL
    ) USING (service_date, trip_id, stop_sequence, stop_id, event)
)
SELECT service_date, trip_id, stop_sequence, stop_id, event, planned_time,
    coalesce(reported, planned_time + to_seconds(delay_s)) AS actual_time, delay_s,
    CASE WHEN own IS NOT NULL THEN 'reported' WHEN delay_s IS NOT NULL THEN 'carried' ELSE 'unknown' END AS source
FROM events
