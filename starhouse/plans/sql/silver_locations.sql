SELECT * EXCLUDE (raw) FROM traced_locations
