-- Every stored profile's newest dep, arr and rate parsed as a number.
WITH newest AS (
    SELECT row_key, qualifier, arg_max(value, ts) AS value FROM profile_cells WHERE family = 'basic'
    GROUP BY row_key, qualifier
), wide AS (
    SELECT row_key,
           max(value) FILTER (WHERE qualifier = 'dep') AS dep,
           max(value) FILTER (WHERE qualifier = 'arr') AS arr,
           max(value) FILTER (WHERE qualifier = 'rate') AS rate
    FROM newest GROUP BY row_key
)
SELECT row_key AS userid, dep, arr,
       CASE WHEN regexp_matches(rate, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(rate AS DOUBLE) END AS rate
FROM wide
