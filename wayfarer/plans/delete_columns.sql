-- Cells without basic:data and basic:offline of the rows named by delete_column mutations.
SELECT * FROM profile_cells c
WHERE NOT (c.family = 'basic' AND c.qualifier IN ('data', 'offline')
           AND EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete_column' AND m.row_key = c.row_key))
