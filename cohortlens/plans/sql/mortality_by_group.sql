-- Cohort size, deaths and death rate by gender and race; missing values form a null group.
SELECT CASE WHEN GENDER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE GENDER END AS GENDER,
       CASE WHEN RACE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE RACE END AS RACE,
       count(*) AS patients,
       sum(CASE WHEN DEATHDATE IS NULL OR DEATHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN 0 ELSE 1 END) AS deaths,
       sum(CASE WHEN DEATHDATE IS NULL OR DEATHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN 0 ELSE 1 END) / count(*) AS death_rate
FROM patients GROUP BY 1, 2
