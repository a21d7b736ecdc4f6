WITH checked AS (
    SELECT job_id, list_filter([
        CASE WHEN max_lines NOT BETWEEN 4 AND 40 THEN 'max_lines' END,
        CASE WHEN min_line_len NOT BETWEEN 3 AND 50 THEN 'min_line_len' END,
        CASE WHEN noise_no NOT BETWEEN 0 AND 2147483647 THEN 'noise_no' END,
        CASE WHEN sample_every NOT BETWEEN 0.2 AND 5 THEN 'sample_every' END,
        CASE WHEN scene_sensitivity NOT BETWEEN 0.05 AND 0.9 THEN 'scene_sensitivity' END,
        CASE WHEN coalesce(length(script), 0) < 10 THEN 'script' END,
        CASE WHEN target_seconds NOT BETWEEN 20 AND 900 THEN 'target_seconds' END,
        CASE WHEN tell_mode NOT IN ('story', 'script') THEN 'tell_mode' END
    ], lambda name: name IS NOT NULL) AS violations
    FROM content_requests
)
SELECT job_id, len(violations) = 0 AS valid, violations FROM checked
