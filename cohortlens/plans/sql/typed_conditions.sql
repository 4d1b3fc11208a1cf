-- The diagnosis export typed: tokens as null, START and STOP as dates.
SELECT CASE WHEN START IS NULL OR START IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE CAST(START AS DATE) END AS START,
       CASE WHEN STOP IS NULL OR STOP IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE CAST(STOP AS DATE) END AS STOP,
       CASE WHEN PATIENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE PATIENT END AS PATIENT,
       CASE WHEN ENCOUNTER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE ENCOUNTER END AS ENCOUNTER,
       CASE WHEN CODE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE CODE END AS CODE,
       CASE WHEN DESCRIPTION IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE DESCRIPTION END AS DESCRIPTION
FROM conditions
