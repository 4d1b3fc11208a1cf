-- Observations whose patient is missing or unknown, with the reason.
SELECT o.*, 'missing patient' AS reason FROM observations o WHERE o.PATIENT IS NULL OR o.PATIENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
UNION ALL
SELECT o.*, 'unknown patient' FROM observations o
WHERE o.PATIENT IS NOT NULL AND o.PATIENT NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND o.PATIENT NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)
