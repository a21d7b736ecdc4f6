WITH files AS (
    SELECT
        host,
        file_name,
        count(DISTINCT line_no) AS lines,
        max(file_modified_at) AS modified_at,
        try_strptime(regexp_extract(file_name, '_([0-9]{8})_[^_]*$', 1), '%Y%m%d') AS named_day
    FROM log_lines
    WHERE ends_with(file_name, '.log') AND contains(file_name, '_')
    GROUP BY host, file_name
)
SELECT
    host,
    file_name,
    lines,
    coalesce(named_day, modified_at) AS file_time,
    if(named_day IS NULL, 'mtime', 'name') AS dated_by,
    file_time < (SELECT max(file_modified_at) FROM log_lines) - INTERVAL 30 DAYS AS expired
FROM files
