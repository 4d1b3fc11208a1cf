SELECT p.Id,
       (SELECT count(*) FROM encounters e WHERE e.PATIENT = p.Id) AS n_encounters,
       (SELECT count(*) FROM encounters e WHERE e.PATIENT = p.Id AND ENCOUNTERCLASS = 'emergency') AS n_emergency,
       (SELECT count(*) FROM encounters e WHERE e.PATIENT = p.Id AND ENCOUNTERCLASS = 'inpatient') AS n_inpatient,
       (SELECT count(*) FROM encounters e WHERE e.PATIENT = p.Id AND ENCOUNTERCLASS = 'icu') AS n_icu,
       coalesce((SELECT sum(TOTAL_CLAIM_COST) FROM encounters e WHERE e.PATIENT = p.Id), 0) AS claim_cost,
       (SELECT max(START) FROM encounters e WHERE e.PATIENT = p.Id) AS last_start,
       (SELECT count(DISTINCT CODE) FROM conditions c WHERE c.PATIENT = p.Id) AS n_conditions,
       (SELECT count(DISTINCT CODE) FROM conditions c WHERE c.PATIENT = p.Id AND (STOP IS NULL OR STOP IN
         ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS n_active,
       (SELECT count(DISTINCT CODE) FROM allergies a WHERE a.PATIENT = p.Id) AS n_allergies
FROM patients p
