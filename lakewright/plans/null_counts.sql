-- Rows and rows with a null company name per snapshot day.
SELECT dt, count(*) AS rows, count(*) FILTER (WHERE company_name IS NULL) AS null_rows
FROM account_licenses GROUP BY dt
