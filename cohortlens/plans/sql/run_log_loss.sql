-- Mean negative log-likelihood per stored run, scores clipped to [1e-15, 1 - 1e-15].
WITH s AS (SELECT * FROM test_scores WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL)
SELECT run_id,
       avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
             + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM s GROUP BY run_id
