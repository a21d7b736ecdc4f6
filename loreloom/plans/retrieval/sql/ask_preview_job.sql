WITH {points},
{requests},
{ranked},
measured AS (
    SELECT *, round(list_sum([(axis[1] - axis[2]) ** 2 FOR axis IN list_zip(asked, given)]), 6) AS distance
    FROM pairs
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, point_id)::INT AS rank FROM measured
)
SELECT request_id, rank, point_id, distance, concat('[', rank, '] ', source, chr(10), text[:600], '...') AS preview
FROM nearest
WHERE rank <= greatest(wanted, 1)
