-- Sorted distinct model folders holding a summary path under ml_outputs/.
SELECT DISTINCT split_part(path, '/', 2) AS model_key
FROM summary_files
WHERE path LIKE 'ml_outputs/%' AND path LIKE '%metrics_summary.txt'
  AND len(string_split(path, '/')) >= 3
  AND NOT (split_part(path, '/', 2) LIKE '\_%' ESCAPE '\' OR split_part(path, '/', 2) LIKE '.%')
