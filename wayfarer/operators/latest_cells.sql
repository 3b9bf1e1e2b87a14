-- Newest version of every cell.
SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
FROM profile_cells GROUP BY row_key, family, qualifier
