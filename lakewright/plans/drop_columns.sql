-- The legacy call log without its schema-text column.
SELECT * EXCLUDE (originalschemas) FROM call_log_legacy
