-- Every stored object with its model folder, file name and kind.
SELECT path,
       CASE WHEN path LIKE 'ml_outputs/%' AND len(string_split(path, '/')) >= 3 THEN split_part(path, '/', 2) END AS folder,
       string_split(path, '/')[-1] AS file_name,
       (path LIKE 'ml_outputs/%' AND path LIKE '%metrics_summary.txt' AND len(string_split(path, '/')) >= 3) AS is_summary,
       content IS NOT NULL AS is_text,
       size
FROM summary_files
