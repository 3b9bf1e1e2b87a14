-- The route profiles table after replacement: exactly the new rows.
WITH kept AS (
    SELECT seq, userid,
           CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep,
           CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr,
           searchcabincode AS cabin,
           CASE WHEN regexp_matches(pdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(pdate AS DATE) END AS pd,
           dt
    FROM flight_searches
    WHERE dt BETWEEN DATE '2026-03-16' AND DATE '2026-03-30'
      AND (searchid = 'NULL' OR usecache = 1) AND userid <> '0'
), g AS (
    SELECT userid, dep, arr,
           SUM(CAST(ROUND(POW(0.7, DATE '2026-03-31' - dt), 15) AS DECIMAL(18, 15))) AS rate,
           list_sort(list(pd))[count(*) // 2 + 1] AS depdate,
           arg_max_null(cabin, seq) AS cabin
    FROM kept WHERE pd >= DATE '2026-03-31'
    GROUP BY userid, dep, arr
), r AS (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY rate DESC, dep ASC NULLS LAST, arr ASC NULLS LAST) AS rank
    FROM g
)
SELECT userid, dep, arr, depdate, cabin, CAST(rate AS DOUBLE) AS rate, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 6
