-- Lines ingest drops, with their number of comma-separated fields.
SELECT value, CAST(len(string_split(value, ',')) AS INTEGER) AS fields FROM raw_log_lines WHERE NOT (len(string_split(value, ',')) >= 85 AND NOT (value = repeat(',', 84)))
