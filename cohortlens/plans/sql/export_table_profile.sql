-- Row and column counts of the four exports the feature job reads; observation column names.
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE patients))::INTEGER AS n_columns, NULL::VARCHAR[] AS column_names
UNION ALL SELECT 'conditions', (SELECT count(*) FROM conditions), (SELECT count(*) FROM (DESCRIBE conditions))::INTEGER, NULL
UNION ALL SELECT 'observations', (SELECT count(*) FROM observations), (SELECT count(*) FROM (DESCRIBE observations))::INTEGER,
       (SELECT list(column_name) FROM (DESCRIBE observations))
UNION ALL SELECT 'encounters', (SELECT count(*) FROM encounters), (SELECT count(*) FROM (DESCRIBE encounters))::INTEGER, NULL
