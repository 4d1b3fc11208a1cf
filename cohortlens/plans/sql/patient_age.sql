-- Birth date and age in whole 365-day years at 2025-01-01.
WITH p AS (SELECT Id, CASE WHEN BIRTHDATE IS NULL OR BIRTHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE CAST(BIRTHDATE AS DATE) END AS bd FROM patients)
SELECT Id, bd AS BIRTHDATE, CAST(floor(date_diff('day', bd, DATE '2025-01-01') / 365) AS INTEGER) AS AGE FROM p
