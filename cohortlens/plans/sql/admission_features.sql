WITH tokens AS (SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'] AS t)
, readings AS (
  SELECT PATIENT, DESCRIPTION, DATE, max(TRY_CAST(trim(VALUE) AS DOUBLE)) AS v
  FROM observations, tokens
  WHERE NOT list_contains(t, VALUE) AND NOT list_contains(t, DATE) AND VALUE IS NOT NULL AND DATE IS NOT NULL
  GROUP BY ALL
), latest AS (
  SELECT e.Id, r.DESCRIPTION, arg_max(r.v, r.DATE) AS v
  FROM encounters e JOIN readings r ON r.PATIENT = e.PATIENT AND r.DATE < e.START GROUP BY ALL
), people AS (
  SELECT Id, CASE WHEN NOT list_contains(t, BIRTHDATE) THEN CAST(BIRTHDATE AS DATE) END AS born,
         CASE WHEN NOT list_contains(t, DEATHDATE) THEN CAST(DEATHDATE AS DATE) END AS died,
         CASE WHEN NOT list_contains(t, GENDER) THEN GENDER END AS GENDER,
         CASE WHEN NOT list_contains(t, RACE) THEN RACE END AS RACE
  FROM patients, tokens
)
SELECT e.Id, e.PATIENT, e.START, e.ENCOUNTERCLASS,
       CAST(floor(date_diff('day', born, CAST(left(START, 10) AS DATE)) / 365) AS INT) AS AGE, GENDER, RACE,
       (SELECT v FROM latest l WHERE l.Id = e.Id AND DESCRIPTION = 'Body mass index (BMI) [Ratio]') AS bmi,
       (SELECT v FROM latest l WHERE l.Id = e.Id AND DESCRIPTION = 'Systolic Blood Pressure') AS systolic_bp,
       (SELECT v FROM latest l WHERE l.Id = e.Id AND DESCRIPTION = 'Diastolic Blood Pressure') AS diastolic_bp,
       (SELECT v FROM latest l WHERE l.Id = e.Id AND DESCRIPTION = 'Heart rate') AS heart_rate,
       CASE WHEN p.Id IS NULL OR died < CAST(left(START, 10) AS DATE) THEN NULL
            WHEN date_diff('day', CAST(left(START, 10) AS DATE), died) <= 365 THEN 1 ELSE 0 END AS DIED_365
FROM encounters e LEFT JOIN people p ON p.Id = e.PATIENT
