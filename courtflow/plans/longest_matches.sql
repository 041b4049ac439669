-- The ten matches with the most distinct point events, ties by match_id; players from the
-- first point (its earliest arrival when it was delivered more than once).
WITH events AS (SELECT DISTINCT * FROM point_feed),
     first_point AS (SELECT match_id, player_1, player_2
                     FROM (SELECT *, row_number() OVER (PARTITION BY match_id
                                                        ORDER BY point_index, arrived_at, server_wins,
                                                                 player_1, player_2) AS rn
                           FROM events)
                     WHERE rn = 1),
     per_match AS (SELECT match_id, count(*) AS n_points FROM events GROUP BY match_id)
SELECT CAST(row_number() OVER (ORDER BY n_points DESC, p.match_id) AS INTEGER) AS rank,
       p.match_id, n_points, player_1, player_2
FROM per_match p JOIN first_point f ON p.match_id = f.match_id
ORDER BY rank
LIMIT 10
