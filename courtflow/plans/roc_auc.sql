-- Exact ROC AUC per model from average ranks (Mann-Whitney U); tied scores count half.
WITH r AS (SELECT model, server_wins,
                  rank() OVER (PARTITION BY model ORDER BY p_server_wins)
                    + (count(*) OVER (PARTITION BY model, p_server_wins) - 1) / 2.0 AS avg_rank
           FROM point_scores),
     c AS (SELECT model,
                  sum(server_wins)::DOUBLE AS pos,
                  sum(1 - server_wins)::DOUBLE AS neg,
                  sum(CASE WHEN server_wins = 1 THEN avg_rank ELSE 0 END)::DOUBLE AS pos_rank_sum
           FROM r GROUP BY model)
SELECT model,
       CASE WHEN pos = 0 OR neg = 0 THEN NULL
            ELSE (pos_rank_sum - pos * (pos + 1) / 2) / (pos * neg) END AS auc
FROM c
