WITH {points}
SELECT collection_name, point_id, write_seq, given AS vector, text, source, chunk, ext FROM points
