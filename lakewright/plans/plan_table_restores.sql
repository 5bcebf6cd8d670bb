-- Days of active partitioned tables without a finished run, a partition or data, with the first reason that applies.
WITH tables AS (
  SELECT DISTINCT lower(hive_table_name) AS table_name FROM table_registry r
  WHERE config_version = (SELECT max(config_version) FROM table_registry x WHERE x.hive_table_name = r.hive_table_name)
    AND enabled AND is_partitioned
),
days AS (SELECT CAST(unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY)) AS DATE) AS dt FROM etl_runs),
runs AS (
  SELECT DISTINCT regexp_replace(upper(job_type), '_API$', '') AS job, start_date AS dt FROM etl_runs
  WHERE status = 'FINISHED' AND job_start_time IS NOT NULL
),
parts AS (
  SELECT lower(table_name) AS table_name, location,
         CASE WHEN regexp_matches(partition_spec, '^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(partition_spec[4:] AS DATE)
              WHEN regexp_matches(partition_spec, '^year=[0-9]+/month=[0-9]+/day=[0-9]+$')
              THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(partition_spec, 'year=([0-9]+)', 1) AS INT),
                   CAST(regexp_extract(partition_spec, 'month=([0-9]+)', 1) AS INT), CAST(regexp_extract(partition_spec, 'day=([0-9]+)', 1) AS INT)) AS DATE) END AS dt
  FROM table_partitions
),
held AS (
  SELECT p.table_name, p.dt, bool_or(f.path IS NOT NULL) AS held
  FROM parts p LEFT JOIN lake_files f ON f.bytes > 0 AND starts_with(f.path, p.location || '/')
       AND NOT regexp_matches(f.path[length(p.location) + 1:], '/[_.]')
  WHERE p.dt IS NOT NULL GROUP BY 1, 2
),
found AS (
  SELECT t.table_name, d.dt, CASE WHEN r.job IS NULL THEN 'no_run' WHEN h.held IS NULL THEN 'no_partition' WHEN NOT h.held THEN 'no_data' END AS reason
  FROM tables t CROSS JOIN days d LEFT JOIN runs r ON r.job = upper(t.table_name) AND r.dt = d.dt
  LEFT JOIN held h ON h.table_name = t.table_name AND h.dt = d.dt
)
SELECT * FROM found WHERE reason IS NOT NULL
