-- A snapshot holds exactly the rows of the source table.
SELECT row_key, family, qualifier, ts, value FROM profile_cells
