requests AS (
    SELECT DISTINCT ON (request_id)
        *,
        regexp_replace(coalesce(question, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        coalesce(top_k, 5) AS wanted,
        regexp_full_match(coalesce(lower(web_fallback), ''), '[\t-\r\x85\pZ]*(1|true|yes|y|on)[\t-\r\x85\pZ]*')
            AS may_use_web,
        coalesce(
            len([x FOR x IN question_vector IF isfinite(x)]) = len(question_vector)
            AND len([x FOR x IN question_vector IF x <> 0]) > 0,
            false
        ) AS searchable
    FROM ask_requests
)
