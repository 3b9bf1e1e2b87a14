-- One {"fl": [...]} document per route and departure day from 2026-03-31's direct-flight lines.
WITH q AS (
    SELECT line_id, day, hour, kind, line,
           json_valid(line) AND json_type(line) = 'OBJECT' AS is_obj
    FROM fare_quote_lines
), p AS (
    SELECT line_id, day, hour, kind,
           CASE WHEN is_obj THEN line->>'dc' END AS dc,
           CASE WHEN is_obj THEN line->>'ac' END AS ac,
           CASE WHEN is_obj THEN line->>'da' END AS da_text,
           CASE WHEN is_obj THEN json_extract(line, '$.dl') END AS dl,
           is_obj
    FROM q
), parsed AS (
    SELECT *, CASE WHEN regexp_matches(da_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(da_text AS DATE) END AS da
    FROM p
), valid AS (
    SELECT * FROM parsed WHERE is_obj AND dc IS NOT NULL AND ac IS NOT NULL AND da IS NOT NULL
), recs AS (
    SELECT dc, ac, da, hour, line_id, unnest(json_extract(dl, '$[*]')) AS rec FROM valid
    WHERE day = DATE '2026-03-31' AND kind = 'zhifei'
), keyed AS (
    SELECT *, rec->>'no' AS no, rec->>'st' AS st FROM recs
), latest AS (
    SELECT dc, ac, da, st, no, rec FROM (
        SELECT *, row_number() OVER (PARTITION BY dc, ac, da, no ORDER BY hour DESC, line_id DESC) AS rn
        FROM keyed WHERE no IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT dc, ac, da, st, no, rec FROM keyed WHERE no IS NULL
)
SELECT dc, ac, da, CAST(count(*) AS INTEGER) AS n,
       '{"fl":[' || string_agg(CAST(rec AS VARCHAR), ',' ORDER BY st NULLS FIRST, no NULLS FIRST, CAST(rec AS VARCHAR)) || ']}' AS doc
FROM latest GROUP BY dc, ac, da
