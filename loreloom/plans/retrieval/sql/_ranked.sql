pairs AS MATERIALIZED (
    SELECT request_id, wanted, question_vector::DOUBLE[] AS asked, points.*
    FROM requests JOIN points USING (collection_name)
    WHERE searchable AND len(given) = len(question_vector)
),
scored AS (SELECT *, round(list_cosine_similarity(asked, given::DOUBLE[]), 6) + 0.0 AS score FROM pairs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, point_id)::INT AS rank FROM scored)
