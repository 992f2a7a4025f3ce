SELECT city_feature, station_name, latitude AS station_latitude, longitude AS station_longitude, address, website,
    map_location
FROM new_stations
