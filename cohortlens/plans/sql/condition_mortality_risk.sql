WITH people AS (
  SELECT Id, CAST(DEATHDATE IS NOT NULL AND DEATHDATE NOT IN
         ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AS INT) AS dead
  FROM patients
), codes AS (SELECT DISTINCT CODE FROM conditions)
, marked AS (
  SELECT CODE, dead, Id IN (SELECT PATIENT FROM conditions c WHERE c.CODE = codes.CODE AND PATIENT IS NOT NULL) AS has
  FROM codes, people
)
SELECT CODE, count_if(has) AS patients, CAST(coalesce(sum(dead) FILTER (has), 0) AS BIGINT) AS deaths,
       avg(dead) FILTER (has) AS death_rate,
       avg(dead) FILTER (has) / nullif(avg(dead) FILTER (NOT has), 0) AS relative_risk
FROM marked GROUP BY CODE
