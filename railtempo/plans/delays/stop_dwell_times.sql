WITH reports AS (
    SELECT *, date_sub('second', arrival_time, departure_time) AS dwell, departure_delay - arrival_delay AS overrun
    FROM trip_updates
    WHERE stop_id <> '' AND departure_time >= arrival_time
        AND abs(arrival_delay) <= 21600 AND abs(departure_delay) <= 21600
),
calls AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, stop_id, arrival_time - to_seconds(arrival_delay)
        ORDER BY recuperation_date DESC, dwell DESC, overrun DESC) = 1
)
SELECT stop_id, count(*) AS calls, avg(dwell - overrun) AS planned_dwell_s, avg(dwell) AS real_dwell_s,
    count(*) FILTER (overrun >= 60) / count(*) AS overrun_share
FROM calls GROUP BY stop_id
