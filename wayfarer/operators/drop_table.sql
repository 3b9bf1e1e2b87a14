-- Dropping profile twice, then an absent table: only the first call finds the table.
SELECT * FROM (VALUES (1, 'profile', true, false), (2, 'profile', false, false), (3, 'no_such_table', false, false))
    AS t(call_no, table_name, existed, exists_after)
