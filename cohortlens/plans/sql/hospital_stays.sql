WITH visits AS (
  SELECT Id, PATIENT, ENCOUNTERCLASS, CAST(replace(START, 'Z', '') AS TIMESTAMP) AS a, TRY_CAST(replace(STOP, 'Z', '') AS TIMESTAMP) AS b
  FROM encounters WHERE ENCOUNTERCLASS IN ('inpatient', 'icu')
), opened AS (
  SELECT *, coalesce(a > max(b) OVER (PARTITION BY PATIENT ORDER BY a, b, Id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM visits WHERE b >= a
), numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY PATIENT ORDER BY a, b, Id ROWS UNBOUNDED PRECEDING) AS stay FROM opened)
, stays AS (
  SELECT PATIENT, min(a) AS stay_start, max(b) AS stay_stop, count(*) AS n_encounters, bool_or(ENCOUNTERCLASS = 'icu') AS has_icu
  FROM numbered GROUP BY PATIENT, stay
)
SELECT *, epoch(stay_stop - stay_start) / 86400 AS days,
       coalesce(epoch(lead(stay_start) OVER (PARTITION BY PATIENT ORDER BY stay_start) - stay_stop) <= 2592000, false) AS readmitted_30d
FROM stays
