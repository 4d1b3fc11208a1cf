-- AUC per stored run as the share of (positive, negative) pairs ranked right, ties one half.
WITH s AS (SELECT * FROM test_scores WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL),
r AS (SELECT run_id, max(model_key) AS model_key,
             count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
      FROM s GROUP BY run_id),
pairs AS (
    SELECT a.run_id, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
    FROM s a JOIN s b ON a.run_id = b.run_id AND a.label = 1 AND b.label = 0
    GROUP BY a.run_id
)
SELECT r.run_id, r.model_key, CASE WHEN P > 0 AND N > 0 THEN pairs.wins / (P * N) END AS auc
FROM r LEFT JOIN pairs USING (run_id)
