-- The five feature rows with the smallest Id.
-- usable reading of each of the four vitals.
WITH p AS (
    SELECT Id,
           CASE WHEN BIRTHDATE IS NULL OR BIRTHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
                THEN NULL ELSE CAST(BIRTHDATE AS DATE) END AS bd,
           CASE WHEN GENDER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE GENDER END AS GENDER,
           CASE WHEN RACE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE RACE END AS RACE,
           CASE WHEN DEATHDATE IS NULL OR DEATHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
                THEN 0 ELSE 1 END AS MORTALITY
    FROM patients
), r AS (
    SELECT PATIENT, DESCRIPTION, VALUE,
           row_number() OVER (
               PARTITION BY PATIENT, DESCRIPTION
               ORDER BY (DATE IS NULL OR DATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) DESC,
                        DATE DESC,
                        TRY_CAST(regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) DESC NULLS LAST
           ) AS rn
    FROM observations
    WHERE DESCRIPTION IN ('Body mass index (BMI) [Ratio]', 'Systolic Blood Pressure', 'Diastolic Blood Pressure', 'Heart rate')
      AND PATIENT IS NOT NULL AND PATIENT NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
      AND VALUE IS NOT NULL AND VALUE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
)
SELECT p.Id,
       CAST(floor(date_diff('day', p.bd, DATE '2025-01-01') / 365) AS INTEGER) AS AGE,
       p.GENDER,
       p.RACE,
       max(CASE WHEN r.DESCRIPTION = 'Body mass index (BMI) [Ratio]' THEN CAST(regexp_replace(r.VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS bmi,
       max(CASE WHEN r.DESCRIPTION = 'Systolic Blood Pressure' THEN CAST(regexp_replace(r.VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS systolic_bp,
       max(CASE WHEN r.DESCRIPTION = 'Diastolic Blood Pressure' THEN CAST(regexp_replace(r.VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS diastolic_bp,
       max(CASE WHEN r.DESCRIPTION = 'Heart rate' THEN CAST(regexp_replace(r.VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS heart_rate,
       p.MORTALITY
FROM p
LEFT JOIN r ON r.PATIENT = p.Id AND r.rn = 1
GROUP BY p.Id, p.bd, p.GENDER, p.RACE, p.MORTALITY
ORDER BY p.Id LIMIT 5
