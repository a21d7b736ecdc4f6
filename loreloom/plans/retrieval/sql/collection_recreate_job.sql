WITH {points},
replayed AS (
    SELECT
        *, len(given) IS DISTINCT FROM lag(len(given)) OVER (PARTITION BY collection_name ORDER BY write_seq) AS creates
    FROM writes
    WHERE storable
),
dated AS (SELECT *, max(write_seq) FILTER (creates) OVER (PARTITION BY collection_name) AS since FROM replayed)
SELECT
    collection_name,
    arg_max(len(given), write_seq)::INT AS dim,
    count(*) FILTER (creates) - 1 AS recreations,
    since AS since_write_seq,
    count(DISTINCT point_id) FILTER (write_seq >= since) AS points,
    count(DISTINCT point_id) - count(DISTINCT point_id) FILTER (write_seq >= since) AS points_lost
FROM dated
GROUP BY collection_name, since
