WITH {points},
{requests},
{ranked}
SELECT request_id, rank, point_id, score FROM ranked WHERE rank <= greatest(wanted, 1)
