SELECT * FROM $utc_pings WHERE event_ind = 1
