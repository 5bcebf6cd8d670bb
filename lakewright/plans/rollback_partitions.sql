-- Versioning then rollback: every journalled partition is restored to its old location.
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
),
active AS (
  SELECT DISTINCT lower(hive_table_name) AS k FROM table_registry r
  WHERE config_version = (SELECT max(config_version) FROM table_registry x WHERE x.hive_table_name = r.hive_table_name)
    AND enabled AND is_partitioned
),
journal AS (
  SELECT t.table_name, CAST(substr(t.partition_spec, 4, 10) AS DATE) AS dt, v.version_ms, t.location AS old_location,
         regexp_replace(t.location, '/dt=[^/]*/?$', '') || '/dt=' || substr(t.partition_spec, 4, 10) || '/ts=' || v.version_ms AS new_location
  FROM table_partitions t
  JOIN versions v ON v.table_name = t.table_name AND v.dt = CAST(substr(t.partition_spec, 4, 10) AS DATE)
  WHERE regexp_matches(t.partition_spec, '^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND NOT regexp_matches(t.location, '/ts=[0-9]+$')
    AND lower(t.table_name) IN (SELECT k FROM active)
)
SELECT table_name, dt, old_location AS location, 'restored' AS status FROM journal
