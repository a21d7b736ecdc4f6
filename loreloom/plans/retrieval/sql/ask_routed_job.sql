WITH {points},
{requests},
{ranked},
listed AS (
    SELECT
        request_id,
        max(score) AS best,
        string_agg(
            printf(
                '- [%s] %s (score=%.6f)',
                coalesce(nullif(point_id, ''), nullif(doc_id, ''), 's' || rank),
                coalesce(nullif(title, ''), nullif(source, ''), 'Untitled'),
                score
            ),
            chr(10) ORDER BY rank
        ) AS lines
    FROM ranked
    WHERE rank <= least(wanted, 5)
    GROUP BY request_id
)
SELECT
    request_id,
    greatest(best, 0) AS best_score,
    CASE WHEN best >= 0.35 THEN 'kb' WHEN may_use_web AND has_web_key THEN 'web' ELSE 'weak_kb' END AS route,
    'Sources:' || chr(10) || coalesce(lines, '(none)') AS sources
FROM requests LEFT JOIN listed USING (request_id)
WHERE stripped <> '' AND wanted BETWEEN 1 AND 10
