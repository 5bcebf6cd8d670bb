-- Snapshot rows whose company name is present; blank strings and NaN values stay.
SELECT * FROM account_licenses WHERE company_name IS NOT NULL
