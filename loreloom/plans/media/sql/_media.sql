media AS (
    SELECT * EXCLUDE (seconds), CASE WHEN seconds > 0 AND isfinite(seconds) THEN seconds END AS duration
    FROM (
        SELECT
            *,
            regexp_replace(regexp_extract(path, '[^/]*$'), '([^.]\.*)\.[^.]*$', '\1') AS stem,
            try_cast(json_extract_string(try_cast(probe AS JSON), '$.format.duration') AS DOUBLE) AS seconds
        FROM media_files
    )
)
