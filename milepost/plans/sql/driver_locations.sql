SELECT * EXCLUDE (last_seq) FROM $primary_city JOIN $last_location USING (driverid)
