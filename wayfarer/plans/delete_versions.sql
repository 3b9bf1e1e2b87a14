-- Cells without the exact versions named by delete_version mutations.
SELECT * FROM profile_cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete_version' AND m.row_key = c.row_key
                  AND m.family = c.family AND m.qualifier = c.qualifier AND m.ts = c.ts)
