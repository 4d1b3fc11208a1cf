-- Names that equal a vital only after trimming blanks and tabs and lower-casing.
WITH v(vital) AS (VALUES ('Body mass index (BMI) [Ratio]'), ('Systolic Blood Pressure'), ('Diastolic Blood Pressure'), ('Heart rate'))
SELECT o.DESCRIPTION, v.vital, count(*) AS n_rows
FROM observations o JOIN v ON lower(regexp_replace(o.DESCRIPTION, '^[ \t]+|[ \t]+$', '', 'g')) = lower(v.vital)
WHERE o.DESCRIPTION NOT IN ('Body mass index (BMI) [Ratio]', 'Systolic Blood Pressure', 'Diastolic Blood Pressure', 'Heart rate')
GROUP BY 1, 2
