-- Accuracy at threshold 0.5, clipped log loss, positive-rate baseline and lift per model.
WITH s AS (SELECT model, server_wins::DOUBLE AS y,
                  greatest(least(p_server_wins, 1 - 1e-15), 1e-15) AS q,
                  CASE WHEN p_server_wins > 0.5 THEN 1 ELSE 0 END AS pred,
                  server_wins
           FROM point_scores),
     m AS (SELECT model, count(*) AS n,
                  avg(CASE WHEN pred = server_wins THEN 1.0 ELSE 0.0 END) AS accuracy,
                  avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss,
                  avg(y) AS baseline
           FROM s GROUP BY model)
SELECT model, n, accuracy, log_loss, baseline, accuracy - baseline AS lift FROM m
