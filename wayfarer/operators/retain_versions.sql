-- The two newest versions of every cell.
SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS v FROM profile_cells
) WHERE v <= 2
