-- Latency figures per match over every odds update (copies included);
-- percentiles interpolate linearly between order statistics.
SELECT match_id,
       count(latency_ms) AS n,
       avg(latency_ms) AS mean_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       max(latency_ms) AS max_ms,
       CASE WHEN epoch_us(max(published_at)) = epoch_us(min(published_at)) THEN NULL
            ELSE count(*) / ((epoch_us(max(published_at)) - epoch_us(min(published_at))) / 1e6) END
           AS points_per_sec
FROM odds_log
GROUP BY match_id
HAVING count(latency_ms) > 0
