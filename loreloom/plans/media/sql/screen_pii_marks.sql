WITH patterns(kind, pattern) AS (
    VALUES
        ('email', '[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}'),
        ('phone', '\+?\d[\d\-\t-\r ]{7,}\d'),
        ('id', '(?:PAN|AADHAAR|PASSPORT|SSN|EMPID)[\t-\r ]*[:\-]?[\t-\r ]*[A-Z0-9\-]{4,}')
)
SELECT media_id, frame_path, line_no, t0, bbox, list(DISTINCT kind ORDER BY kind) AS kinds
FROM screen_lines JOIN patterns ON regexp_matches(text, pattern, 'i')
WHERE length(text) >= 10
GROUP BY ALL
