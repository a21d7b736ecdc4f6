WITH {media},
timed AS (
    SELECT
        job_id,
        video.duration AS video_s,
        voice.duration AS voice_s,
        round(voice.duration * 1000)::BIGINT AS needed,
        nullif(round(music.duration * 1000), 0)::BIGINT AS available
    FROM content_requests
    JOIN media AS video ON video.media_id = video_id
    JOIN media AS voice ON voice.media_id = voice_id
    LEFT JOIN media AS music ON music.media_id = music_id
    WHERE video.duration IS NOT NULL AND voice.duration IS NOT NULL
)
SELECT
    job_id,
    abs(video_s - voice_s) > 0.25 AS stretched,
    if(stretched, video_s / voice_s, 1) AS stretch_ratio,
    if(available >= needed, 1, needed // available + 1) AS music_loops,
    CASE WHEN available IS NOT NULL THEN needed END AS music_ms
FROM timed
