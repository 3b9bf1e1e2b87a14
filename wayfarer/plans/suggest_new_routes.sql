-- Routes of users with like searches, by the chance of a walk over users and routes.
WITH listed AS (
    SELECT DISTINCT CASE scode WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE scode END AS dep,
           CASE ecode WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE ecode END AS arr
    FROM air_routes
), kept AS (
    SELECT userid, dt,
           CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep,
           CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr,
           CASE WHEN regexp_matches(pdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(pdate AS DATE) END AS pd
    FROM flight_searches
    WHERE dt BETWEEN DATE '2026-03-16' AND DATE '2026-03-30' AND (searchid = 'NULL' OR usecache = 1) AND userid <> '0'
), s AS (
    SELECT userid, dep || '>' || arr AS r, dep, arr, SUM(POW(0.7, DATE '2026-03-31' - dt)) AS score
    FROM kept JOIN listed USING (dep, arr) WHERE pd >= DATE '2026-03-31' GROUP BY ALL
), p AS (
    SELECT *, score / sum(score) OVER (PARTITION BY userid) AS p, count(*) OVER (PARTITION BY userid) AS routes, count(*) OVER (PARTITION BY r) AS users FROM s
), walk AS (
    SELECT a.userid, c.dep, c.arr, c.r, round(sum(a.p / a.users / b.routes), 9) AS chance
    FROM p a JOIN p b ON a.r = b.r JOIN p c ON c.userid = b.userid GROUP BY ALL
)
SELECT userid, dep, arr, chance, CAST(row_number() OVER (PARTITION BY userid ORDER BY chance DESC, dep, arr) AS INTEGER) AS rank
FROM walk WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.userid = walk.userid AND s.r = walk.r)
QUALIFY rank <= 5
