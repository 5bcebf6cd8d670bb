-- Licenses inserted, updated or deleted between each snapshot day and the one before it.
WITH s AS (SELECT DISTINCT * FROM account_licenses),
days AS (SELECT dt, lead(dt) OVER (ORDER BY dt) AS next FROM (SELECT DISTINCT dt FROM s)),
earlier AS (SELECT s.*, next FROM s JOIN days USING (dt) WHERE next IS NOT NULL),
changes AS (
  SELECT s.* EXCLUDE (dt), CASE WHEN e.licenseid IS NULL THEN 'I' ELSE 'U' END AS operation, s.dt
  FROM s LEFT JOIN earlier e ON e.licenseid = s.licenseid AND e.next = s.dt
  WHERE e.licenseid IS NULL
     OR row(s.ngbs_account_id, s.first_name, s.last_name, s.company_name, s.account_created, s.account_status, s.licenseid, s.parentid, s.license_added, s.description, s.qty, s.billing_type, s.package_name, s.provisioning_params, s.packageid, s.currency, s.price, s.discount, s.mrr, s.exchange_rate, s.renewal_day, s.last_modified)
        IS DISTINCT FROM row(e.ngbs_account_id, e.first_name, e.last_name, e.company_name, e.account_created, e.account_status, e.licenseid, e.parentid, e.license_added, e.description, e.qty, e.billing_type, e.package_name, e.provisioning_params, e.packageid, e.currency, e.price, e.discount, e.mrr, e.exchange_rate, e.renewal_day, e.last_modified)
  UNION ALL
  SELECT e.* EXCLUDE (dt, next), 'D', e.next
  FROM earlier e LEFT JOIN s ON s.licenseid = e.licenseid AND s.dt = e.next WHERE s.licenseid IS NULL
)
SELECT * EXCLUDE (dt), CAST(dt AS TIMESTAMP) AS ts_inserted_to_kafka, CAST(dt AS TIMESTAMP) AS ts_read_from_kafka, dt FROM changes
