-- Patients having each vital, and having none, as a share of the cohort.
WITH has AS (
    SELECT DISTINCT o.PATIENT, o.DESCRIPTION FROM observations o JOIN patients p ON p.Id = o.PATIENT
    WHERE o.DESCRIPTION IN ('Body mass index (BMI) [Ratio]', 'Systolic Blood Pressure', 'Diastolic Blood Pressure', 'Heart rate') AND o.VALUE IS NOT NULL AND o.VALUE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
), v(vital) AS (VALUES ('Body mass index (BMI) [Ratio]'), ('Systolic Blood Pressure'), ('Diastolic Blood Pressure'), ('Heart rate')),
n AS (SELECT count(*) AS total FROM patients)
SELECT v.vital, (SELECT count(*) FROM has WHERE has.DESCRIPTION = v.vital) AS patients,
       (SELECT count(*) FROM has WHERE has.DESCRIPTION = v.vital) / n.total AS share
FROM v, n
UNION ALL
SELECT 'none', n.total - (SELECT count(DISTINCT PATIENT) FROM has), (n.total - (SELECT count(DISTINCT PATIENT) FROM has)) / n.total FROM n
