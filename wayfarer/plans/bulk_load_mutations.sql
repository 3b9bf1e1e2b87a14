-- All valid puts bulk-loaded into the cells; logically an upsert; 3 versions kept.
WITH puts AS (
    SELECT * FROM cell_mutations
    WHERE op = 'put' AND value IS NOT NULL AND qualifier IS NOT NULL AND ts IS NOT NULL AND family IN ('basic', 'extra')
), writes AS (
    SELECT row_key, family, qualifier, ts, value FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY batch_id DESC, seq DESC) AS rn
        FROM puts
    ) WHERE rn = 1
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
