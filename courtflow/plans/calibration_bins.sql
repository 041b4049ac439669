-- Calibration per model and tenth of the probability range; bin = edges at or below p, minus 1.
WITH edges AS (SELECT i::DOUBLE * CAST(0.1 AS DOUBLE) AS e FROM range(11) t(i)),
     binned AS (SELECT s.model, s.p_server_wins, s.server_wins,
                       (SELECT count(*) FROM edges WHERE e <= s.p_server_wins) - 1 AS bin
                FROM point_scores s)
SELECT model, CAST(bin AS INTEGER) AS bin, count(*) AS n,
       avg(p_server_wins) AS mean_pred,
       avg(server_wins::DOUBLE) AS mean_actual,
       abs(avg(p_server_wins) - avg(server_wins::DOUBLE)) AS gap
FROM binned
WHERE bin BETWEEN 0 AND 9
GROUP BY model, bin
