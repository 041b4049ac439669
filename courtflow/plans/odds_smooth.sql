-- Trailing 20-update mean of both set win chances, one update per point (latest publish wins).
WITH updates AS (SELECT DISTINCT * FROM odds_log),
     latest AS (SELECT *, row_number() OVER (PARTITION BY match_id, point_index
                                             ORDER BY published_at DESC, p1_set_win DESC) AS rn
                FROM updates)
SELECT match_id, point_index,
       avg(p1_set_win) OVER w AS smooth_p1,
       avg(p2_set_win) OVER w AS smooth_p2
FROM latest
WHERE rn = 1
WINDOW w AS (PARTITION BY match_id ORDER BY point_index ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
