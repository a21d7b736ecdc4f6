WITH spoken AS (
    SELECT DISTINCT
        media_id, seg_no, start_s, end_s, regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS said
    FROM speech_segments
    WHERE track = 'asr' AND start_s >= 0 AND start_s < end_s AND isfinite(end_s)
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY media_id ORDER BY start_s, end_s, seg_no)::INT AS cue_no,
        [
            printf('%02d:%02d:%02d,%03d', ms // 3600000, ms // 60000 % 60, ms // 1000 % 60, ms % 1000)
            FOR ms IN [round(start_s * 1000)::BIGINT, round(end_s * 1000)::BIGINT]
        ] AS times
    FROM spoken
    WHERE said <> ''
)
SELECT
    media_id,
    cue_no,
    seg_no,
    concat_ws(chr(10), cue_no, times[1] || ' --> ' || times[2], regexp_replace(said, '(\n)+', '\1', 'g'), '', '') AS cue
FROM numbered
