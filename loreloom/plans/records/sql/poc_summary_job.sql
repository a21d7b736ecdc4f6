WITH records AS (
    SELECT
        *,
        [
            regexp_replace(trim(line, '-• '), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR line IN regexp_split_to_array(llm_reply, '[\r\n]') IF regexp_matches(line, '[^\t-\r\x85\pZ]')
        ] AS said,
        list_filter([
            'Goal: ' || nullif(goal, ''),
            CASE WHEN len(steps_taken) > 0 THEN concat('Setup: ', steps_taken[1]) END,
            CASE WHEN len(issues) > 0 THEN concat('Issue: ', issues[1]) END,
            CASE WHEN len(fixes) > 0 THEN concat('Fix: ', fixes[1]) END,
            'Result: ' || nullif(outcome, '')
        ], lambda bullet: bullet IS NOT NULL) AS known
    FROM poc_records
    WHERE poc_key IS NOT NULL AND title IS NOT NULL AND goal IS NOT NULL
)
SELECT
    record_id,
    poc_key,
    'model' AS method,
    coalesce(said[1][:160], 'Summary unavailable.') AS tldr,
    said[2:6] AS bullets,
    if(len(said) > 6, array_to_string(said[7:], ' ')[:600], 'In this POC...') AS voiceover
FROM records
WHERE llm_reply IS NOT NULL
UNION ALL
SELECT
    record_id,
    poc_key,
    'rule',
    coalesce(nullif(title[:160], ''), 'POC done'),
    list_resize(known, 5, '—'),
    'This quick POC demonstrates the setup, issues, fixes, and outcome.'
FROM records
WHERE llm_reply IS NULL
