-- Publishing latency per replay run, joined to the run's stage and status.
SELECT o.run_key, r.run_id, r.stage, r.status,
       count(*) AS updates,
       count(o.latency_ms) AS timed,
       avg(o.latency_ms) AS mean_ms,
       max(o.latency_ms) AS max_ms
FROM odds_log o
JOIN run_log r ON o.run_key = r.run_key
GROUP BY o.run_key, r.run_id, r.stage, r.status
