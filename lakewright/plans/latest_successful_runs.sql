-- Latest start of a finished run per job and data day, with the number of finished runs.
SELECT job_type AS job, start_date, max(job_start_time) AS latest_start, count(*) AS runs
FROM etl_runs WHERE status = 'FINISHED' AND job_start_time IS NOT NULL
GROUP BY job_type, start_date
