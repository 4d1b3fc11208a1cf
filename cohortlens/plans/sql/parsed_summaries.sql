-- Every name/value pair of the readable model-level summaries; the last line of a name wins.
WITH d AS (
    SELECT DISTINCT split_part(path, '/', 2) AS model_key
    FROM summary_files
    WHERE path LIKE 'ml_outputs/%' AND path LIKE '%metrics_summary.txt'
      AND len(string_split(path, '/')) >= 3
      AND NOT (split_part(path, '/', 2) LIKE '\_%' ESCAPE '\' OR split_part(path, '/', 2) LIKE '.%')
), c AS (
    SELECT split_part(path, '/', 2) AS model_key,
           arg_min(content, (CASE WHEN len(string_split(path, '/')) = 3 THEN 0 ELSE 1 END, path)) AS content
    FROM summary_files
    WHERE path LIKE 'ml_outputs/%'
      AND ((len(string_split(path, '/')) = 3 AND split_part(path, '/', 3) = 'metrics_summary.txt')
        OR (len(string_split(path, '/')) = 4 AND split_part(path, '/', 3) = 'metrics_summary.txt'
            AND split_part(path, '/', 4) LIKE 'part-%'))
    GROUP BY 1
), lines AS (
    SELECT model_key, unnest(string_split(regexp_replace(content, '^\s+|\s+$', '', 'g'), chr(10))) AS line,
           unnest(range(len(string_split(regexp_replace(content, '^\s+|\s+$', '', 'g'), chr(10))))) AS pos
    FROM d JOIN c USING (model_key)
    WHERE c.content IS NOT NULL
), pairs AS (
    SELECT model_key, pos,
           regexp_replace(substr(line, 1, strpos(line, ':') - 1), '^\s+|\s+$', '', 'g') AS name,
           regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g') AS value
    FROM lines WHERE strpos(line, ':') > 0
), latest AS (
    SELECT model_key, name, arg_max(value, pos) AS value FROM pairs GROUP BY 1, 2
)
SELECT model_key, name,
       CASE WHEN lower(value) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(value AS DOUBLE) END AS value_num,
       CASE WHEN TRY_CAST(value AS DOUBLE) IS NULL THEN value END AS value_text
FROM latest
