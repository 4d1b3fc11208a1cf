-- The patient export typed: tokens as null, birth date parsed, dead flag.
SELECT CASE WHEN Id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE Id END AS Id,
       CASE WHEN BIRTHDATE IS NULL OR BIRTHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE CAST(BIRTHDATE AS DATE) END AS BIRTHDATE,
       CASE WHEN DEATHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE DEATHDATE END AS DEATHDATE,
       CASE WHEN GENDER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE GENDER END AS GENDER,
       CASE WHEN RACE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE RACE END AS RACE,
       CASE WHEN ETHNICITY IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE ETHNICITY END AS ETHNICITY,
       NOT (DEATHDATE IS NULL OR DEATHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS dead
FROM patients
