"""Sales analyses. Each takes a session and a location: a loaded warehouse or an extract."""
