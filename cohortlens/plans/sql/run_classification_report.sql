-- Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.
WITH s AS (SELECT * FROM test_scores WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL),
c AS (SELECT run_id, max(model_key) AS model_key, count(*) AS n,
                count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
                count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
         FROM s GROUP BY run_id),
k AS (
    SELECT run_id, n, '0' AS row_name, tn + fp + fn > 0 AS present,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall,
           CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1,
           tn + fp AS support
    FROM c
    UNION ALL
    SELECT run_id, n, '1', tp + fn + fp > 0,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END,
           tp + fn
    FROM c
)
SELECT run_id, row_name, precision, recall, f1, support FROM k WHERE present
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM c
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM k WHERE present GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / max(n), sum(recall * support) / max(n), sum(f1 * support) / max(n), max(n)
FROM k WHERE present GROUP BY run_id
