WITH {files},
articles AS (
    SELECT
        *,
        regexp_replace(source, '([^.]\.*)\.[^.]*$', '\1') AS slug,
        array_to_string([coalesce(page, '') FOR page IN page_texts], chr(10)) AS joined,
        regexp_replace(regexp_replace(joined, '<[^>]+>', '', 'g'), '(\n\n)\n+', '\1', 'g') AS bare,
        regexp_replace(bare, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS body
    FROM files
    WHERE path ILIKE '%.pdf'
)
SELECT
    folder,
    path,
    (start // 1000)::INT AS chunk,
    slug,
    coalesce(nullif(pdf_info.title, ''), slug) AS title,
    coalesce(pdf_info.author, '') AS author,
    coalesce(pdf_info.subject, '') AS subject,
    coalesce(pdf_info.keywords, '') AS keywords,
    substr(body, start + 1, 1200) AS content
FROM (SELECT *, unnest(range(0, greatest(length(body) - 200, 1), 1000)) AS start FROM articles WHERE body <> '')
