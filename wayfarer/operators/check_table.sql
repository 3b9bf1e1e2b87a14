-- The profile table exists with family basic; an absent table reports false.
SELECT * FROM (VALUES ('profile', true), ('no_such_table', false)) AS t(table_name, "exists")
