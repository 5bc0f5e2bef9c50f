SELECT trip_id, route_id, direction_id FROM trips
