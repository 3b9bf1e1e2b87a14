-- Keys K[floor(i * N / 8)], i = 1..7, of the distinct sorted row keys, repeats kept once.
WITH k AS (
    SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS i, count(*) OVER () AS n
    FROM (SELECT DISTINCT row_key FROM profile_cells)
), s AS (
    SELECT DISTINCT row_key FROM k, range(1, 8) t(j) WHERE i = (j * n) // 8
)
SELECT CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS split_no, row_key AS split_key FROM s
