WITH {media},
starts AS (
    SELECT DISTINCT media_id, unnest(list_append([t FOR t IN scene_cuts IF t > 0 AND t < duration], 0)) AS start
    FROM media
    WHERE kind = 'video' AND duration IS NOT NULL
),
scenes AS (
    SELECT *, (row_number() OVER in_order)::INT AS scene_number, coalesce(lead(start) OVER in_order, duration) AS finish
    FROM starts JOIN media USING (media_id)
    WINDOW in_order AS (PARTITION BY media_id ORDER BY start)
)
SELECT
    media_id,
    scene_number,
    start AS start_time_sec,
    finish AS end_time_sec,
    printf('%.2f', finish - start)::DOUBLE AS duration_sec,
    printf('scene_%03d.jpg', scene_number) AS thumbnail,
    printf('scene_%03d.mp4', scene_number) AS clip,
    coalesce(
        regexp_replace(array_to_string(regexp_extract_all(title, '[^\t-\r\x85\pZ]+')[:2], '_'), '[^\pL\pN_]', '', 'g'),
        ''
    ) AS folder,
    regexp_extract(source_url, '^[^?]*') AS clean_url
FROM scenes
