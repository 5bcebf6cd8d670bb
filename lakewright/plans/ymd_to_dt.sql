-- Legacy rows with year, month and day replaced by one date key.
SELECT * EXCLUDE (year, month, day), TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt
FROM call_log_legacy
