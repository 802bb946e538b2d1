SELECT * EXCLUDE (raw) FROM traced_demographics
