WITH {media},
paired AS (
    SELECT
        job_id,
        lower(regexp_replace(nullif(cut_mode, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS asked,
        coalesce(nullif(asked, 'default'), 'none') AS mode,
        video.duration AS video_s,
        voice.duration AS audio_s
    FROM content_requests
    JOIN media AS video ON video.media_id = video_id
    JOIN media AS voice ON voice.media_id = voice_id
    WHERE video.duration IS NOT NULL AND voice.duration IS NOT NULL
)
SELECT
    job_id,
    mode,
    video_s,
    audio_s,
    CASE
        WHEN abs(video_s - audio_s) <= 0.1 THEN 'none'
        WHEN mode IN ('video', 'cut_video') AND video_s > audio_s THEN 'trim_video'
        WHEN mode IN ('audio', 'cut_audio') AND audio_s > video_s THEN 'trim_audio'
        ELSE 'none'
    END AS action,
    if(mode = 'none', video_s, least(video_s, audio_s)) AS output_s,
    if(mode = 'none', greatest(video_s - audio_s, 0), 0) AS pad_s
FROM paired
