-- Each user's newest stored offline route list, one row per element.
WITH o AS (
    SELECT row_key, arg_max(value, ts) AS v FROM profile_cells
    WHERE family = 'basic' AND qualifier = 'offline' GROUP BY row_key
), j AS (
    SELECT row_key, TRY_CAST(replace(v, '''', '"') AS JSON) AS js FROM o WHERE starts_with(ltrim(v), '[')
), e AS (
    SELECT row_key, js, unnest(range(CAST(json_array_length(js) AS BIGINT))) AS i FROM j WHERE json_type(js) = 'ARRAY'
), x AS (
    SELECT row_key, i, json_extract(js, '$[' || i || ']') AS el FROM e
)
SELECT row_key AS userid, CAST(i + 1 AS INTEGER) AS pos, el->>'dep' AS dep, el->>'arr' AS arr,
       CASE WHEN regexp_matches(el->>'date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(el->>'date' AS DATE) END AS depdate,
       CASE WHEN el->>'cabin' <> 'null' THEN el->>'cabin' END AS cabin,
       TRY_CAST(el->>'rate' AS DOUBLE) AS rate
FROM x
