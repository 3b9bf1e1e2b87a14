-- Each stored profile's newest basic cells as plain columns.
WITH newest AS (
    SELECT row_key, qualifier, arg_max(value, ts) AS value FROM profile_cells WHERE family = 'basic'
    GROUP BY row_key, qualifier
)
SELECT row_key,
       max(value) FILTER (WHERE qualifier = 'dep') AS dep,
       max(value) FILTER (WHERE qualifier = 'arr') AS arr,
       max(value) FILTER (WHERE qualifier = 'depdate') AS depdate,
       max(value) FILTER (WHERE qualifier = 'cabin') AS cabin,
       max(value) FILTER (WHERE qualifier = 'rate') AS rate,
       max(value) FILTER (WHERE qualifier = 'data') AS data,
       max(value) FILTER (WHERE qualifier = 'offline') AS offline
FROM newest GROUP BY row_key
