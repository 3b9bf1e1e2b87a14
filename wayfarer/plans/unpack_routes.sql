-- Stored packed routes, one row per valid item.
WITH data AS (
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
SELECT userid, pos, dep, arr, depdate, cabin, rate FROM hist
