-- The visit export typed: tokens as null, START and STOP as UTC instants, costs as doubles.
SELECT CASE WHEN Id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE Id END AS Id,
       CASE WHEN START IS NULL OR START IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE strptime(START, '%Y-%m-%dT%H:%M:%SZ') END AS START,
       CASE WHEN STOP IS NULL OR STOP IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE strptime(STOP, '%Y-%m-%dT%H:%M:%SZ') END AS STOP,
       CASE WHEN PATIENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE PATIENT END AS PATIENT,
       CASE WHEN ORGANIZATION IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE ORGANIZATION END AS ORGANIZATION,
       CASE WHEN PAYER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE PAYER END AS PAYER,
       CASE WHEN ENCOUNTERCLASS IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE ENCOUNTERCLASS END AS ENCOUNTERCLASS,
       CASE WHEN CODE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE CODE END AS CODE,
       CASE WHEN DESCRIPTION IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE DESCRIPTION END AS DESCRIPTION,
       CAST(BASE_ENCOUNTER_COST AS DOUBLE) AS BASE_ENCOUNTER_COST,
       CAST(TOTAL_CLAIM_COST AS DOUBLE) AS TOTAL_CLAIM_COST,
       CAST(PAYER_COVERAGE AS DOUBLE) AS PAYER_COVERAGE,
       CASE WHEN REASONDESCRIPTION IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE REASONDESCRIPTION END AS REASONDESCRIPTION
FROM encounters
