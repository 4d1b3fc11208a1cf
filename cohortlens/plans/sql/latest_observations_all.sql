-- Latest usable reading of every measurement per patient, with the pair's reading count.
WITH r AS (
    SELECT PATIENT, DESCRIPTION, DATE, VALUE,
           row_number() OVER (PARTITION BY PATIENT, DESCRIPTION ORDER BY (DATE IS NULL OR DATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) DESC, CASE WHEN DATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE DATE END DESC NULLS LAST, TRY_CAST(regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) DESC NULLS LAST, regexp_replace(VALUE, '^\s+|\s+$', '', 'g') DESC, VALUE DESC) AS rn,
           count(*) OVER (PARTITION BY PATIENT, DESCRIPTION) AS n_readings
    FROM observations
    WHERE PATIENT IS NOT NULL AND PATIENT NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND VALUE IS NOT NULL AND VALUE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
)
SELECT PATIENT, DESCRIPTION, DATE, VALUE, n_readings FROM r WHERE rn = 1
