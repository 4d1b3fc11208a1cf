-- The six-line summary text per stored run, four decimals, a missing AUC written nan.
WITH s AS (SELECT * FROM test_scores WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL),
c AS (SELECT run_id, max(model_key) AS model_key, count(*) AS n,
                count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
                count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
         FROM s GROUP BY run_id),
g AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS dp, count(*) FILTER (WHERE label = 0) AS dn FROM s GROUP BY run_id, score),
cu AS (SELECT run_id, dp, dn, sum(dp) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp FROM g),
a AS (SELECT run_id, CASE WHEN sum(dp) > 0 AND sum(dn) > 0 THEN sum(dn * (tp - dp / 2.0)) / (sum(dp) * sum(dn)) END AS auc FROM cu GROUP BY run_id)
SELECT c.run_id,
       'Model: ' || model_key || chr(10)
       || 'Accuracy:  ' || printf('%.4f', (tp + tn) / n) || chr(10)
       || 'Precision: ' || printf('%.4f', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END) || chr(10)
       || 'Recall:    ' || printf('%.4f', CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END) || chr(10)
       || 'F1 Score:  ' || printf('%.4f', CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END) || chr(10)
       || 'AUC:       ' || coalesce(printf('%.4f', a.auc), 'nan') || chr(10) AS summary
FROM c JOIN a USING (run_id)
