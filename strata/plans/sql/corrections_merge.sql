WITH {{current}}
SELECT * EXCLUDE (source, source_version) FROM current_readings
