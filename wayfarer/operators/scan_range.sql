-- Newest basic cells of the row keys in ['M', 'a').
SELECT row_key, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
FROM profile_cells WHERE family = 'basic' AND row_key >= 'M' AND row_key < 'a'
GROUP BY row_key, qualifier
