-- Rows filed under another day than the day their call started, by day and lateness.
SELECT dt, CAST(dt - call_day AS INTEGER) AS days_late, count(*) AS row_count
FROM (
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt,
         CAST(TRY_STRPTIME(trim(starttime), '%Y-%m-%d %H:%M:%S') AS DATE) AS call_day
  FROM call_log_legacy
)
WHERE call_day IS NOT NULL AND dt IS NOT NULL AND dt <> call_day
GROUP BY 1, 2
