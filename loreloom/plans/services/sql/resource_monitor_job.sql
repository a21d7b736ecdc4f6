WITH calls AS (
    SELECT DISTINCT ON (call_id)
        *,
        greatest(if(isfinite(wall_s), wall_s, 0), 1e-9) AS wall,
        (probe_end.cpu_user_s + probe_end.cpu_system_s) - (probe_start.cpu_user_s + probe_start.cpu_system_s) AS busy
    FROM service_calls
)
SELECT
    call_id,
    function_name,
    tag,
    if(failed, 'error', 'ok') AS status,
    floor(wall * 1000)::BIGINT AS latency_ms,
    printf('%.2f', busy / wall * 100 / coalesce(nullif(cpu_count, 0), 1))::DOUBLE AS cpu_percent,
    printf('%.2f', probe_start.rss_bytes / 1048576)::DOUBLE AS rss_mb_start,
    printf('%.2f', probe_end.rss_bytes / 1048576)::DOUBLE AS rss_mb_end,
    printf('%.2f', (probe_end.rss_bytes - probe_start.rss_bytes) / 1048576)::DOUBLE AS rss_mb_delta
FROM calls
WHERE tag IS DISTINCT FROM 'thumbnail' OR latency_ms >= 2000
