-- Cells without the rows named by delete_row mutations.
SELECT * FROM profile_cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete_row' AND m.row_key = c.row_key)
