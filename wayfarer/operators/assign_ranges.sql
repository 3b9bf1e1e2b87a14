-- Every distinct row key with the number of split keys at or below it.
WITH k AS (
    SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS i, count(*) OVER () AS n
    FROM (SELECT DISTINCT row_key FROM profile_cells)
), s AS (
    SELECT DISTINCT row_key FROM k, range(1, 8) t(j) WHERE i = (j * n) // 8
)
SELECT d.row_key, CAST((SELECT count(*) FROM s WHERE s.row_key <= d.row_key) AS INTEGER) AS range_no
FROM (SELECT DISTINCT row_key FROM profile_cells) d
