-- Cells without the (row, family) pairs named by delete_family mutations.
SELECT * FROM profile_cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete_family' AND m.row_key = c.row_key
                  AND m.family = c.family)
