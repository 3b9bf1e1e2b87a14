-- Every buyer with each predicted route; nulls when none.
WITH tickets AS (
    SELECT d.order_id, d.detail_id, o.user_id AS userid, CASE d.dep_code WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE d.dep_code END AS dep,
           CASE d.arr_code WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE d.arr_code END AS arr, d.dep_time, d.cabin
    FROM ticket_details d JOIN ticket_orders o ON d.order_id = o.order_id
    WHERE o.orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
      AND o.dt >= DATE '2026-03-30' AND d.dt >= DATE '2026-03-30'
      AND CAST(timezone('UTC', d.dep_time) AS DATE) >= DATE '2026-03-31'
), today AS (
    SELECT seq, userid, CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep, CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr,
           CASE WHEN regexp_matches(pdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(pdate AS DATE) END AS pdate, searchcabincode AS cabin
    FROM flight_searches WHERE dt = DATE '2026-03-31'
), counts AS (
    SELECT userid, dep, arr,
           list_sort(list(pdate) FILTER (WHERE pdate IS NOT NULL))[count(pdate) // 2 + 1] AS depdate,
           arg_max_null(cabin, seq) AS cabin, CAST(count(*) AS DOUBLE) AS rate
    FROM today GROUP BY userid, dep, arr
), data AS (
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
), hist AS (SELECT * FROM history WHERE depdate IS NOT NULL AND rate IS NOT NULL), merged AS (
    SELECT userid, dep, arr, max(depdate) AS depdate, arg_max_null(cabin, ord) AS cabin, sum(rate) AS rate
    FROM (
        SELECT userid, dep, arr, depdate, cabin, rate, pos AS ord FROM hist
        UNION ALL
        SELECT userid, dep, arr, depdate, cabin, rate, 1000000000 AS ord FROM counts
    ) GROUP BY userid, dep, arr
), blended AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY userid ORDER BY rate DESC, dep ASC NULLS LAST, arr ASC NULLS LAST) AS INTEGER) AS rank
    FROM merged
), pred AS (SELECT * FROM blended WHERE rank <= 5)
SELECT b.userid, p.dep, p.arr, p.rank
FROM (SELECT DISTINCT userid FROM tickets) b LEFT JOIN pred p ON p.userid = b.userid
