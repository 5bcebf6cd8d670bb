-- Per job (upper-cased, without a trailing _API) and data day: runs by status, first finished start,
-- hours from the end of the data day to it, and the head of the latest failed run's message.
WITH r AS (SELECT *, regexp_replace(upper(job_type), '_API$', '') AS job FROM etl_runs),
last_fail AS (
  SELECT job, start_date, split_part(message, chr(10), 1) AS last_failure
  FROM r WHERE status = 'FAILED'
  QUALIFY row_number() OVER (PARTITION BY job, start_date ORDER BY job_start_time DESC NULLS LAST, etl_log_id DESC) = 1
)
SELECT job, start_date, count(*) AS runs,
  count(*) FILTER (WHERE status = 'FINISHED') AS finished,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE status = 'RUNNING') AS running,
  min(job_start_time) FILTER (WHERE status = 'FINISHED') AS first_finished_start,
  (epoch_us(min(job_start_time) FILTER (WHERE status = 'FINISHED'))
     - epoch_us(CAST(start_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3.6e9 AS hours_to_finish,
  any_value(l.last_failure) AS last_failure
FROM r LEFT JOIN last_fail l USING (job, start_date)
GROUP BY job, start_date
