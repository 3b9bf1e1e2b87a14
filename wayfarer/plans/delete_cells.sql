-- Cells without the cells named by delete_column mutations, all versions.
SELECT * FROM profile_cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete_column' AND m.row_key = c.row_key
                  AND m.family = c.family AND m.qualifier = c.qualifier)
