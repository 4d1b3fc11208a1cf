-- Balanced row weight per label over all patients: n / (classes * n_class).
WITH l AS (SELECT CASE WHEN DEATHDATE IS NULL OR DEATHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN 0 ELSE 1 END AS label FROM patients),
c AS (SELECT label, count(*) AS n_rows FROM l GROUP BY label)
SELECT label, n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows) AS weight FROM c
