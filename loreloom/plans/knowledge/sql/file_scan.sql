WITH {files}
SELECT
    folder,
    path,
    file_id,
    size_bytes,
    versions,
    source,
    lower(regexp_extract(ltrim(source, '.'), '\.[^.]*$')) AS ext,
    CASE
        WHEN ext IN ('.md', '.txt') THEN 'text'
        WHEN ext IN ('.csv', '.html') THEN ext[2:]
        WHEN ext IN ('.pdf', '.docx') THEN 'pages'
        ELSE 'unsupported'
    END AS reader,
    if(reader = 'pages', page_texts IS NOT NULL, content IS NOT NULL) AS readable,
    CASE WHEN content IS NOT NULL THEN try(decode(content)) IS NOT NULL END AS valid_utf8,
    count(*) OVER (PARTITION BY folder, source) > 1 AS name_clash
FROM files
