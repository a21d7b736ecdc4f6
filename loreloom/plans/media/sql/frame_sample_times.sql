WITH {media},
stepped AS (
    SELECT job_id, media_id, duration, greatest(coalesce(sample_every, 0.8), 0.5) AS step
    FROM content_requests JOIN media ON media_id = video_id
    WHERE coalesce(sample_every BETWEEN 0.2 AND 5, true)
)
SELECT job_id, sample_no, media_id, sample_no * step AS t
FROM (SELECT *, unnest(range(ceil(duration / step)::BIGINT + 1)) AS sample_no FROM stepped)
WHERE sample_no * step < duration
