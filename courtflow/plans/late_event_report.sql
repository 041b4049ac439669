-- Events that arrived after some later point of the same match, and by how much.
WITH events AS (SELECT DISTINCT match_id, point_index, arrived_at FROM point_feed),
     later AS (SELECT *, min(arrived_at) OVER (PARTITION BY match_id ORDER BY point_index
                                               RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                         AS first_later
               FROM events)
SELECT match_id, point_index, arrived_at,
       (epoch_us(arrived_at) - epoch_us(first_later)) / 1e6 AS delay_s
FROM later
WHERE first_later < arrived_at
