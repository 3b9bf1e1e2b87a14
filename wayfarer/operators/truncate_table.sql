-- A truncated cell table holds no rows.
SELECT row_key, family, qualifier, ts, value FROM profile_cells WHERE false
