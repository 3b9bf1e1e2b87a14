-- The stored best route of every buyer; nulls without a profile.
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
SELECT b.userid, w.dep, w.arr, w.rate
FROM (SELECT DISTINCT user_id AS userid FROM ticket_orders) b LEFT JOIN wide w ON w.row_key = b.userid
