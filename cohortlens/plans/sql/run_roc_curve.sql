-- Exact ROC points per stored run: ties as one point, collinear interior points dropped, (0,0) first.
WITH s AS (SELECT * FROM test_scores WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL),
g AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS dp, count(*) FILTER (WHERE label = 0) AS dn
      FROM s GROUP BY run_id, score),
c AS (
    SELECT run_id, score, dp, dn,
           sum(dp) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(dn) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           lead(dp) OVER (PARTITION BY run_id ORDER BY score DESC) AS ndp,
           lead(dn) OVER (PARTITION BY run_id ORDER BY score DESC) AS ndn,
           row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS rn
    FROM g
),
t AS (SELECT run_id, sum(dp) AS P, sum(dn) AS N FROM g GROUP BY run_id),
k AS (SELECT * FROM c WHERE rn = 1 OR ndp IS NULL OR ndp <> dp OR ndn <> dn),
pts AS (
    SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS INTEGER) AS point,
           score AS threshold, fp, tp FROM k
    UNION ALL
    SELECT run_id, 0, NULL, 0, 0 FROM t
)
SELECT pts.run_id, point, threshold, fp, tp,
       CASE WHEN N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 THEN tp / P END AS tpr
FROM pts JOIN t USING (run_id)
