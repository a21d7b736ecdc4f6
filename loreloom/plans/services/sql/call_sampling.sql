SELECT
    call_id,
    host,
    function_name,
    row_number() OVER (PARTITION BY host, function_name ORDER BY started_at, call_id) AS call_no,
    started_at
FROM (SELECT DISTINCT call_id, host, function_name, started_at FROM service_calls)
QUALIFY call_no % 10 = 0
