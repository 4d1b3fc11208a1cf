SELECT run_id, CAST(list_sum([CAST(score >= b / 10.0::DOUBLE AS INT) FOR b IN range(1, 10)]) AS INT) AS band,
       count(*) AS n, avg(score) AS mean_score, avg(label) AS death_rate
FROM test_scores
WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
