-- Rows written per job and data day by its latest finished run, the average over the days written in the
-- seven days before, and whether the day wrote less than half of that average.
WITH r AS (
  SELECT regexp_replace(upper(job_type), '_API$', '') AS job, start_date, counts, job_start_time, etl_log_id
  FROM etl_runs WHERE status = 'FINISHED' AND counts IS NOT NULL
),
daily AS (
  SELECT job, start_date, counts AS rows FROM r
  QUALIFY row_number() OVER (PARTITION BY job, start_date ORDER BY job_start_time DESC NULLS LAST, etl_log_id DESC) = 1
)
SELECT d.job, d.start_date, d.rows,
  (SELECT avg(p.rows) FROM daily p WHERE p.job = d.job AND p.start_date BETWEEN d.start_date - 7 AND d.start_date - 1) AS prev_week_avg,
  coalesce(d.rows < 0.5 * (SELECT avg(p.rows) FROM daily p WHERE p.job = d.job AND p.start_date BETWEEN d.start_date - 7 AND d.start_date - 1), false) AS low
FROM daily d
