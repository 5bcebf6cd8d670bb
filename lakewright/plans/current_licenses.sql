-- Each license's row from the latest day it appears on, with that day as last_seen.
SELECT DISTINCT licenseid, ngbs_account_id, first_name, last_name, company_name, account_created, account_status,
       parentid, license_added, description, qty, billing_type, package_name, provisioning_params, packageid,
       currency, price, discount, mrr, exchange_rate, renewal_day, last_modified, dt AS last_seen
FROM account_licenses
QUALIFY dt = max(dt) OVER (PARTITION BY licenseid)
