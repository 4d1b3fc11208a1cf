-- The Alive/Dead confusion grid per stored run.
WITH s AS (SELECT * FROM test_scores WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL),
c AS (SELECT run_id, max(model_key) AS model_key, count(*) AS n,
                count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
                count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
         FROM s GROUP BY run_id)
SELECT run_id, 'Alive' AS actual, tn AS Alive, fp AS Dead FROM c
UNION ALL SELECT run_id, 'Dead', fn, tp FROM c
