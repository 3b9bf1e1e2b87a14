-- Every cell version with its 1-based position in storage order.
SELECT row_key, family, qualifier, ts, value,
       row_number() OVER (ORDER BY family, row_key, qualifier, ts DESC) AS pos
FROM profile_cells
