WITH {points},
written AS (
    SELECT collection_name, count(*) AS writes, count(*) FILTER (NOT storable) AS rejected, max(written_at) AS latest
    FROM writes
    GROUP BY collection_name
)
SELECT
    collection_name,
    writes,
    rejected,
    writes - rejected - count(point_id) AS overwritten,
    count(point_id) AS points,
    count(DISTINCT source) AS sources,
    min(len(given))::INT AS min_dim,
    max(len(given))::INT AS max_dim,
    latest AS last_written_at
FROM written LEFT JOIN points USING (collection_name)
GROUP BY collection_name, writes, rejected, latest
