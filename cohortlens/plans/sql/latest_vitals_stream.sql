-- Final state of the streaming latest-vitals table: the latest value of each vital per patient.
WITH r AS (
    SELECT PATIENT, DESCRIPTION, VALUE,
           row_number() OVER (PARTITION BY PATIENT, DESCRIPTION ORDER BY (DATE IS NULL OR DATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) DESC, CASE WHEN DATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE DATE END DESC NULLS LAST, TRY_CAST(regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) DESC NULLS LAST, regexp_replace(VALUE, '^\s+|\s+$', '', 'g') DESC, VALUE DESC) AS rn
    FROM observations
    WHERE DESCRIPTION IN ('Body mass index (BMI) [Ratio]', 'Systolic Blood Pressure', 'Diastolic Blood Pressure', 'Heart rate')
      AND PATIENT IS NOT NULL AND PATIENT NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND VALUE IS NOT NULL AND VALUE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
)
SELECT PATIENT,
       max(CASE WHEN DESCRIPTION = 'Body mass index (BMI) [Ratio]' THEN CAST(regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS bmi,
       max(CASE WHEN DESCRIPTION = 'Systolic Blood Pressure' THEN CAST(regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS systolic_bp,
       max(CASE WHEN DESCRIPTION = 'Diastolic Blood Pressure' THEN CAST(regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS diastolic_bp,
       max(CASE WHEN DESCRIPTION = 'Heart rate' THEN CAST(regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS heart_rate
FROM r WHERE rn = 1 GROUP BY PATIENT
