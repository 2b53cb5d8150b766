-- Distinct station numbers of the region list.
SELECT DISTINCT station_id FROM regional_stations
