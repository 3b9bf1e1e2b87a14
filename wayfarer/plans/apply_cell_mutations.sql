-- The queue of puts and deletes applied in (batch_id, seq) order; 3 versions kept.
WITH m AS (
    SELECT *, CAST(batch_id AS HUGEINT) * 100000000000000000 + seq AS o FROM cell_mutations
), events AS (
    SELECT row_key, family, qualifier, ts, value, CAST(-1 AS HUGEINT) AS o FROM profile_cells
    UNION ALL
    SELECT row_key, family, qualifier, ts, value, o FROM m
    WHERE op = 'put' AND value IS NOT NULL AND qualifier IS NOT NULL AND ts IS NOT NULL AND family IN ('basic', 'extra')
), cand AS (
    SELECT row_key, family, qualifier, ts, arg_max(value, o) AS value, max(o) AS o FROM events
    GROUP BY row_key, family, qualifier, ts
), merged AS (
    SELECT c.row_key, c.family, c.qualifier, c.ts, c.value FROM cand c
    WHERE c.o > greatest(
        coalesce((SELECT max(o) FROM m WHERE op = 'delete_row' AND m.row_key = c.row_key), -2),
        coalesce((SELECT max(o) FROM m WHERE op = 'delete_family' AND m.row_key = c.row_key AND m.family = c.family), -2),
        coalesce((SELECT max(o) FROM m WHERE op = 'delete_column' AND m.row_key = c.row_key AND m.family = c.family
                  AND m.qualifier = c.qualifier), -2),
        coalesce((SELECT max(o) FROM m WHERE op = 'delete_version' AND m.row_key = c.row_key AND m.family = c.family
                  AND m.qualifier = c.qualifier AND m.ts = c.ts), -2))
)
SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS v FROM merged
) WHERE v <= 3
