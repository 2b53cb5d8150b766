-- Temperature readings strictly before 2013-06-04.
SELECT * FROM temperature_readings WHERE obs_date < DATE '2013-06-04'
