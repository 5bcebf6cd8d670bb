-- Legacy rows keyed by their partition day and marked as inserts at midnight UTC of that day.
SELECT * EXCLUDE (year, month, day, ts, dt), dt, 'I' AS operation, ts AS ts_inserted_to_kafka, ts AS ts_read_from_kafka
FROM (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt,
         CAST(TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS TIMESTAMP) AS ts
  FROM call_log_legacy
)
