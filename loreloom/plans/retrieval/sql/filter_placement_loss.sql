WITH {points},
{requests},
{ranked},
found AS (
    SELECT
        request_id,
        count(*) AS candidates,
        (list({'id': point_id, 'place': rank} ORDER BY rank) FILTER (lower(ranked.ext) = lower(requests.ext)))[:6]
            AS fitting
    FROM ranked JOIN requests USING (request_id)
    WHERE score >= 0.25
    GROUP BY request_id
)
SELECT
    request_id,
    coalesce(candidates, 0) AS candidates,
    coalesce(len(fitting), 0)::INT AS hits_before,
    coalesce(len([hit FOR hit IN fitting IF hit.place <= 36]), 0)::INT AS hits_after,
    coalesce([hit.id FOR hit IN fitting IF hit.place > 36], []) AS lost_ids
FROM requests LEFT JOIN found USING (request_id)
WHERE searchable AND ext <> ''
