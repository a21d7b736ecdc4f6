WITH patterns(kind, pattern) AS (
    VALUES
        ('api_key', 'sk-[A-Za-z0-9]{10,}'),
        ('cloud_key', 'AKIA[0-9A-Z]{16}'),
        ('email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
        ('ip', '\b\d{1,3}(\.\d{1,3}){3}\b'),
        ('windows_path', '[A-Za-z]:\\[^\n\r]*'),
        ('password', '(?i)password[\t-\r ]*=[\t-\r ]*.+'),
        ('token', '(?i)token[\t-\r ]*=[\t-\r ]*.+')
)
SELECT doc_id, list(kind ORDER BY kind) AS kinds
FROM documents JOIN patterns ON regexp_matches(text, pattern)
GROUP BY doc_id
