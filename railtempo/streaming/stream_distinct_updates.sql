SELECT DISTINCT trip_id, stop_id, departure_time, departure_delay, arrival_time, arrival_delay, recuperation_date
FROM trip_updates
