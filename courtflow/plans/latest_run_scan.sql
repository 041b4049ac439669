-- Newest complete run of each stage: greatest run_id, then latest start, then largest key.
SELECT stage, run_key, run_id, path
FROM (SELECT *, row_number() OVER (PARTITION BY stage
                                   ORDER BY run_id DESC, started_at DESC, run_key DESC) AS rn
      FROM run_log
      WHERE status = 'complete')
WHERE rn = 1
