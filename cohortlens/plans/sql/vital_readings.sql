-- The four vital-sign readings of the log, unchanged, duplicates kept.
SELECT DATE, PATIENT, DESCRIPTION, VALUE FROM observations WHERE DESCRIPTION IN ('Body mass index (BMI) [Ratio]', 'Systolic Blood Pressure', 'Diastolic Blood Pressure', 'Heart rate')
