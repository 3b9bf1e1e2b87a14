-- Routes of two publish runs, a day apart, and those in both.
WITH days AS (SELECT unnest([DATE '2026-03-30', DATE '2026-03-31']) AS as_of), kept AS (
    SELECT as_of, userid, dt,
           CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep,
           CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr,
           CASE WHEN regexp_matches(pdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(pdate AS DATE) END AS pd
    FROM flight_searches, days
    WHERE dt BETWEEN as_of - 15 AND as_of - 1 AND (searchid = 'NULL' OR usecache = 1) AND userid <> '0'
), scored AS (
    SELECT as_of, userid, dep, arr, SUM(CAST(ROUND(POW(0.7, as_of - dt), 15) AS DECIMAL(18, 15))) AS rate FROM kept WHERE pd >= as_of GROUP BY ALL
), top AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY as_of, userid ORDER BY rate DESC, dep ASC NULLS LAST, arr ASC NULLS LAST) <= 6
), routes AS (
    SELECT userid, dep, arr, count(*) AS runs, bool_or(as_of = DATE '2026-03-30') AS old FROM top GROUP BY ALL
)
SELECT userid, count(*) FILTER (old) AS routes_before, count(*) FILTER (NOT old OR runs = 2) AS routes_after, count(*) FILTER (runs = 2) AS kept
FROM routes GROUP BY userid
