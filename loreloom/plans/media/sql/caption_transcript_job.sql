WITH tracks AS (
    SELECT media_id, track, string_agg(coalesce(text, ''), ' ' ORDER BY seg_no) AS joined
    FROM (SELECT DISTINCT media_id, track, seg_no, text FROM speech_segments WHERE track IN ('de', 'en', 'hi'))
    GROUP BY media_id, track
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY list_position(['de', 'en', 'hi'], track)) = 1
),
online AS (
    SELECT media_id, coalesce(
        nullif(regexp_extract(source_url, 'v=([A-Za-z0-9_-]{11})', 1), ''),
        nullif(regexp_extract(source_url, 'clip\.example/([A-Za-z0-9_-]{11})', 1), '')
    ) AS video_code
    FROM media_files
    WHERE source_url IS NOT NULL
)
SELECT
    online.media_id,
    CASE WHEN video_code IS NULL THEN 'bad_url' WHEN track IS NULL THEN 'no_transcript' ELSE 'ok' END AS status,
    video_code,
    track AS language,
    regexp_replace(
        regexp_replace(trim(regexp_replace(joined, '[\t-\r\x85\pZ]+', ' ', 'g')), ' ([,.!?;:])', '\1', 'g'),
        '([.!?।]) ', '\1' || chr(10), 'g'
    ) AS transcript
FROM online LEFT JOIN tracks ON tracks.media_id = online.media_id AND video_code IS NOT NULL
