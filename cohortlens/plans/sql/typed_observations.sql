-- The log typed: fields trimmed, tokens as null, numeric value, usable flag (patient known, name present).
WITH o AS (
    SELECT CASE WHEN regexp_replace(DATE, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(DATE, '^\s+|\s+$', '', 'g') END AS DATE, CASE WHEN regexp_replace(PATIENT, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(PATIENT, '^\s+|\s+$', '', 'g') END AS PATIENT, CASE WHEN regexp_replace(ENCOUNTER, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(ENCOUNTER, '^\s+|\s+$', '', 'g') END AS ENCOUNTER,
           CASE WHEN regexp_replace(DESCRIPTION, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(DESCRIPTION, '^\s+|\s+$', '', 'g') END AS DESCRIPTION, CASE WHEN regexp_replace(VALUE, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(VALUE, '^\s+|\s+$', '', 'g') END AS VALUE
    FROM observations
)
SELECT DATE, PATIENT, ENCOUNTER, DESCRIPTION, VALUE,
       CASE WHEN regexp_full_match(VALUE, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(VALUE AS DOUBLE) END AS value_num,
       (PATIENT IS NOT NULL AND DESCRIPTION IS NOT NULL AND PATIENT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)) AS usable
FROM o
