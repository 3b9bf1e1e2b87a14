-- Per user: stored and new best route, and how many profile routes a publish run keeps, adds and drops.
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
), p AS (SELECT * FROM r WHERE rank <= 6),
data AS (
    SELECT row_key, arg_max(value, ts) AS data FROM profile_cells
    WHERE family = 'basic' AND qualifier = 'data' GROUP BY row_key
), items AS (
    SELECT row_key, unnest(generate_series(1, len(parts))) AS pos, unnest(parts) AS item
    FROM (SELECT row_key, string_split(data, '#') AS parts FROM data WHERE data <> '')
), fields AS (
    SELECT row_key, pos, string_split(replace(replace(item, '(', ''), ')', ''), ',') AS f FROM items
), history AS (
    SELECT row_key AS userid, CAST(pos AS INTEGER) AS pos, f[1] AS dep, f[2] AS arr,
           CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[3] AS DATE) END AS depdate,
           CASE WHEN f[4] <> 'null' THEN f[4] END AS cabin,
           CASE WHEN regexp_matches(f[5], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[5] AS DOUBLE) END AS rate
    FROM fields
    WHERE len(f) = 5
), hist AS (SELECT * FROM history WHERE depdate IS NOT NULL AND rate IS NOT NULL)
, stored AS (SELECT DISTINCT userid, dep, arr FROM hist
), fresh AS (SELECT DISTINCT userid, dep, arr FROM p
), both_sides AS (
    SELECT coalesce(s.userid, f.userid) AS userid, s.userid IS NOT NULL AS old, f.userid IS NOT NULL AS new
    FROM stored s FULL OUTER JOIN fresh f ON s.userid = f.userid AND s.dep = f.dep AND s.arr = f.arr
), counts AS (
    SELECT userid, count(*) FILTER (WHERE old AND new) AS kept, count(*) FILTER (WHERE new AND NOT old) AS added,
           count(*) FILTER (WHERE old AND NOT new) AS dropped
    FROM both_sides GROUP BY userid
), newest AS (
    SELECT row_key, qualifier, arg_max(value, ts) AS value FROM profile_cells WHERE family = 'basic'
    GROUP BY row_key, qualifier
), stored_best AS (
    SELECT row_key AS userid, max(value) FILTER (WHERE qualifier = 'dep') AS stored_dep,
           max(value) FILTER (WHERE qualifier = 'arr') AS stored_arr
    FROM newest GROUP BY row_key
), new_best AS (
    SELECT userid, dep AS new_dep, arr AS new_arr FROM p WHERE rank = 1
), users AS (
    SELECT userid FROM stored_best UNION SELECT userid FROM new_best UNION SELECT userid FROM counts
)
SELECT u.userid, sb.stored_dep, sb.stored_arr, nb.new_dep, nb.new_arr,
       NOT (sb.stored_dep IS NOT DISTINCT FROM nb.new_dep AND sb.stored_arr IS NOT DISTINCT FROM nb.new_arr) AS best_changed,
       coalesce(c.kept, 0) AS kept, coalesce(c.added, 0) AS added, coalesce(c.dropped, 0) AS dropped
FROM users u LEFT JOIN stored_best sb ON sb.userid = u.userid LEFT JOIN new_best nb ON nb.userid = u.userid
LEFT JOIN counts c ON c.userid = u.userid
