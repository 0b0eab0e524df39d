-- The ping log with its instants as UTC timestamps, whatever the session's time zone.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM geolocation
