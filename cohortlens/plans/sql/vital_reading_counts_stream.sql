-- Daily reading counts per vital over the whole log (rows with a date).
SELECT TRY_CAST(substr(DATE, 1, 10) AS DATE) AS day, DESCRIPTION, count(*) AS n_rows
FROM observations
WHERE DESCRIPTION IN ('Body mass index (BMI) [Ratio]', 'Systolic Blood Pressure', 'Diastolic Blood Pressure', 'Heart rate') AND DATE IS NOT NULL AND DATE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
GROUP BY substr(DATE, 1, 10), DESCRIPTION
