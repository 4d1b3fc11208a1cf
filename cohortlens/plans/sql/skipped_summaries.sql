-- Discovered models whose model-level summary is missing or not text.
WITH d AS (
    SELECT DISTINCT split_part(path, '/', 2) AS model_key
    FROM summary_files
    WHERE path LIKE 'ml_outputs/%' AND path LIKE '%metrics_summary.txt'
      AND len(string_split(path, '/')) >= 3
      AND NOT (split_part(path, '/', 2) LIKE '\_%' ESCAPE '\' OR split_part(path, '/', 2) LIKE '.%')
), c AS (
    SELECT split_part(path, '/', 2) AS model_key,
           arg_min(content, (CASE WHEN len(string_split(path, '/')) = 3 THEN 0 ELSE 1 END, path)) AS content,
           count(*) AS n
    FROM summary_files
    WHERE path LIKE 'ml_outputs/%'
      AND ((len(string_split(path, '/')) = 3 AND split_part(path, '/', 3) = 'metrics_summary.txt')
        OR (len(string_split(path, '/')) = 4 AND split_part(path, '/', 3) = 'metrics_summary.txt'
            AND split_part(path, '/', 4) LIKE 'part-%'))
    GROUP BY 1
)
SELECT d.model_key,
       CASE WHEN c.n IS NULL THEN 'no summary at model level' ELSE 'not text' END AS reason
FROM d LEFT JOIN c USING (model_key)
WHERE c.n IS NULL OR c.content IS NULL
