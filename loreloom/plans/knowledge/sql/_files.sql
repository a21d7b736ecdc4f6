files AS (
    SELECT
        *,
        regexp_extract(path, '[^/]*$') AS source,
        count(DISTINCT file_id) OVER (PARTITION BY folder, path) AS versions
    FROM kb_files
    QUALIFY row_number() OVER (PARTITION BY folder, path ORDER BY modified_at DESC, file_id DESC) = 1
)
