-- The published profile of every user: best route fields, the packed list and the JSON list.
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
), p AS (SELECT * FROM r WHERE rank <= 6)
, items AS (
    SELECT *, '(' || coalesce(dep, 'null') || ',' || coalesce(arr, 'null') || ',' || coalesce(strftime(depdate, '%Y-%m-%d'), 'null')
              || ',' || coalesce(cabin, 'null') || ',' || regexp_replace(regexp_replace(CAST(CAST(rate AS DECIMAL(38, 15)) AS VARCHAR), '0+$', ''), '\.$', '.0') || ')' AS item,
           regexp_replace(CAST(json_object('dep', dep, 'arr', arr, 'date', strftime(depdate, '%Y-%m-%d'), 'cabin', cabin) AS VARCHAR), '}$', '')
              || ',"rate":' || regexp_replace(regexp_replace(CAST(CAST(rate AS DECIMAL(38, 15)) AS VARCHAR), '0+$', ''), '\.$', '.0') || '}' AS obj
    FROM p
)
SELECT userid,
       arg_min_null(dep, rank) AS dep, arg_min_null(arr, rank) AS arr,
       arg_min_null(strftime(depdate, '%Y-%m-%d'), rank) AS depdate,
       coalesce(arg_min_null(cabin, rank), 'null') AS cabin,
       CAST(arg_min_null(rate, rank) AS DOUBLE) AS rate,
       string_agg(item, '#' ORDER BY rank DESC) AS data,
       '[' || string_agg(obj, ',' ORDER BY rank DESC) || ']' AS offline
FROM items GROUP BY userid
