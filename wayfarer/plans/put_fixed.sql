-- Each user's latest search of 2026-03-31 written under headers dep, arr, depdate.
WITH latest AS (
    SELECT userid, arg_max(dep, seq) AS dep, arg_max(arr, seq) AS arr, arg_max(pdate, seq) AS pdate FROM (
        SELECT userid, seq, coalesce(dep, chr(0)) AS dep, coalesce(arr, chr(0)) AS arr, coalesce(pdate, chr(0)) AS pdate
        FROM flight_searches WHERE dt = DATE '2026-03-31'
    ) GROUP BY userid
), writes AS (
    SELECT userid AS row_key, 'basic' AS family, q AS qualifier, CAST(1775001600000 AS BIGINT) AS ts, v AS value
    FROM (
        SELECT userid, 'dep' AS q, dep AS v FROM latest UNION ALL
        SELECT userid, 'arr', arr FROM latest UNION ALL
        SELECT userid, 'depdate', pdate FROM latest
    ) WHERE v <> chr(0)
), merged AS (
    SELECT c.row_key, c.family, c.qualifier, c.ts, c.value FROM profile_cells c
    WHERE NOT EXISTS (SELECT 1 FROM writes w WHERE w.row_key = c.row_key AND w.family = c.family
                      AND w.qualifier = c.qualifier AND w.ts = c.ts)
    UNION ALL
    SELECT row_key, family, qualifier, ts, value FROM writes
)
SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS v FROM merged
) WHERE v <= 3
