-- Accuracy, precision, recall and F1 for class 1 per stored run; 0/0 gives 0.
WITH s AS (SELECT * FROM test_scores WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL),
c AS (SELECT run_id, max(model_key) AS model_key, count(*) AS n,
                count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
                count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
         FROM s GROUP BY run_id)
SELECT run_id, model_key, n,
       (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
