-- Temperature readings dated 1950-01-01 to 2014-12-31.
SELECT * FROM temperature_readings WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
