-- How death dates are written: null, missing token, valid date or other text.
WITH k AS (
    SELECT CASE WHEN DEATHDATE IS NULL THEN 'null'
                WHEN DEATHDATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN 'token'
                WHEN regexp_full_match(DEATHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(DEATHDATE AS DATE) IS NOT NULL THEN 'date'
                ELSE 'other' END AS kind
    FROM patients
), kinds(kind, counted_as_dead) AS (VALUES ('null', false), ('token', false), ('date', true), ('other', true))
SELECT kinds.kind, (SELECT count(*) FROM k WHERE k.kind = kinds.kind) AS n_patients, counted_as_dead FROM kinds
