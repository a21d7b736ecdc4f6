WITH {requests}
SELECT
    request_id,
    stripped AS question,
    wanted AS top_k,
    may_use_web AS web_fallback,
    if(stripped = '', ['empty_question'], []) || if(wanted BETWEEN 1 AND 10, [], ['top_k_range']) AS errors,
    stripped <> '' AND wanted BETWEEN 1 AND 10 AS valid
FROM requests
