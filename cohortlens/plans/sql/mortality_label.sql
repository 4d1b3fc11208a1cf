-- 1 when the death date is present (not null and not a missing-value token).
SELECT Id, CASE WHEN DEATHDATE IS NULL OR DEATHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN 0 ELSE 1 END AS MORTALITY FROM patients
