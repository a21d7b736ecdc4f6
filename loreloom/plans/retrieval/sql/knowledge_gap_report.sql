WITH {points},
{requests},
{ranked},
asks AS (
    SELECT
        collection_name,
        asked_at,
        trim(lower(regexp_replace(question, '[\t-\r\x85\pZ]+', ' ', 'g')), ' .!?।') AS wording,
        greatest(score, 0) AS best
    FROM requests LEFT JOIN (SELECT request_id, score FROM ranked WHERE rank = 1) USING (request_id)
    WHERE searchable
)
SELECT
    collection_name,
    wording AS question,
    count(*) AS asks,
    max(best) AS best_score,
    min(asked_at) AS first_asked_at,
    max(asked_at) AS last_asked_at
FROM asks
WHERE best < 0.35 AND wording <> ''
GROUP BY collection_name, wording
