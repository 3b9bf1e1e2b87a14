-- Batch 1's basic puts as per-row maps, written at version 1775001600000.
WITH latest AS (
    SELECT row_key, qualifier, arg_max_null(value, seq) AS value FROM cell_mutations
    WHERE op = 'put' AND batch_id = 1 AND family = 'basic' AND qualifier IS NOT NULL
    GROUP BY row_key, qualifier
), writes AS (
    SELECT row_key, 'basic' AS family, qualifier, CAST(1775001600000 AS BIGINT) AS ts, value FROM latest
    WHERE value IS NOT NULL
), merged AS (
    SELECT c.row_key, c.family, c.qualifier, c.ts, c.value FROM profile_cells c
    WHERE NOT EXISTS (SELECT 1 FROM writes w WHERE w.row_key = c.row_key AND w.family = c.family
                      AND w.qualifier = c.qualifier AND w.ts = c.ts)
    UNION ALL
    SELECT row_key, family, qualifier, ts, value FROM writes
)
SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS v FROM merged
) WHERE v <= 3
