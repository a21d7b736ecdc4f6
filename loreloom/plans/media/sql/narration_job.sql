WITH {media}
SELECT
    job_id,
    len(regexp_extract_all(script, '[^\t-\r\x85\pZ]+'))::INT AS words,
    coalesce(nullif(target_seconds, 0), nullif(floor(printf('%.2f', duration)::DOUBLE), 0), 60)::BIGINT AS "seconds",
    least(greatest(floor(words / greatest("seconds", 1) * 60), 110), 200)::INT AS wpm,
    floor(180 * (wpm / 160))::INT AS rate,
    stem || '_narration.wav' AS narration_file,
    stem || '_narrated.mp4' AS video_file
FROM content_requests JOIN media ON media_id = video_id
WHERE script IS NOT NULL
