-- Rows of the log that occur more than once (all nine columns, nulls equal).
SELECT DATE, PATIENT, ENCOUNTER, CATEGORY, CODE, DESCRIPTION, VALUE, UNITS, TYPE, count(*) AS copies
FROM observations GROUP BY ALL HAVING count(*) > 1
