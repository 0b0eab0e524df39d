SELECT * FROM $last_location
