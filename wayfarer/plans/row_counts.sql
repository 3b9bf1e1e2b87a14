-- Rows and distinct keys of the main inputs.
SELECT 'flight_searches' AS table_name, count(*) AS rows, count(DISTINCT userid) AS keys FROM flight_searches
UNION ALL
SELECT 'profile_cells', count(*), count(DISTINCT row_key) FROM profile_cells
UNION ALL
SELECT 'fare_quote_lines', count(*), count(DISTINCT line_id) FROM fare_quote_lines
