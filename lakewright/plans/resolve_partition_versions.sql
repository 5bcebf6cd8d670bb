-- Each table day's load version: the latest finished run's start, or midnight UTC of the day, in epoch ms.
WITH runs AS (
  SELECT regexp_replace(upper(job_type), '_API$', '') AS job, start_date, max(job_start_time) AS latest_start
  FROM etl_runs WHERE status = 'FINISHED' AND job_start_time IS NOT NULL GROUP BY 1, 2
),
parts AS (
  SELECT DISTINCT table_name, CAST(substr(partition_spec, 4, 10) AS DATE) AS dt
  FROM table_partitions WHERE regexp_matches(partition_spec, '^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
versions AS (
  SELECT p.table_name, p.dt, epoch_ms(coalesce(r.latest_start, CAST(p.dt AS TIMESTAMP) AT TIME ZONE 'UTC')) AS version_ms
  FROM parts p LEFT JOIN runs r ON r.job = upper(p.table_name) AND r.start_date = p.dt
)
SELECT * FROM versions
