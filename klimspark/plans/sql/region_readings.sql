-- Precipitation readings of the region's stations.
SELECT * FROM precipitation_readings WHERE station_id IN (SELECT station_id FROM regional_stations)
