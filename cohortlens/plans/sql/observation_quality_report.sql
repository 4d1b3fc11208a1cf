-- Data-quality counts per measurement name.
WITH d AS (
    SELECT DESCRIPTION, sum(n - 1) AS duplicate_rows
    FROM (SELECT DESCRIPTION, count(*) AS n FROM observations GROUP BY DATE, PATIENT, ENCOUNTER, CATEGORY, CODE, DESCRIPTION, VALUE, UNITS, TYPE)
    GROUP BY 1
)
SELECT o.DESCRIPTION, count(*) AS n_rows,
       count(*) FILTER (WHERE DATE IS NULL OR DATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS missing_date,
       count(*) FILTER (WHERE PATIENT IS NULL OR PATIENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS missing_patient,
       count(*) FILTER (WHERE VALUE IS NULL OR VALUE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS missing_value,
       count(*) FILTER (WHERE TYPE = 'numeric' AND VALUE IS NOT NULL AND VALUE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
                        AND NOT regexp_full_match(regexp_replace(VALUE, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS non_numeric,
       count(*) FILTER (WHERE PATIENT IS NOT NULL AND PATIENT NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND PATIENT NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)) AS unknown_patient,
       max(d.duplicate_rows) AS duplicate_rows
FROM observations o JOIN d ON o.DESCRIPTION IS NOT DISTINCT FROM d.DESCRIPTION
GROUP BY o.DESCRIPTION
