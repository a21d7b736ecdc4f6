writes AS (
    SELECT DISTINCT ON (write_seq)
        * EXCLUDE (vector, embedding, vec_values),
        CASE WHEN len(vector) > 0 THEN vector WHEN len(embedding) > 0 THEN embedding ELSE vec_values END AS given,
        coalesce(
            point_id IS NOT NULL
            AND len([x FOR x IN given IF isfinite(x)]) = len(given) AND len([x FOR x IN given IF x <> 0]) > 0,
            false
        ) AS storable
    FROM point_writes
),
points AS (
    SELECT * FROM writes WHERE storable
    QUALIFY row_number() OVER (PARTITION BY collection_name, point_id ORDER BY write_seq DESC) = 1
)
