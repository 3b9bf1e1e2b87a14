-- Prices of searched flight days at the last search and now.
WITH q AS (
    SELECT *, json_valid(line) AND json_type(line) = 'OBJECT' AS is_obj FROM fare_watch_lines
), p AS (
    SELECT line_id, day, hour, kind, line->>'dc' AS dc, line->>'ac' AS ac, line->>'da' AS da_text, json_extract(line, '$.dl') AS dl FROM q WHERE is_obj
), valid AS (
    SELECT *, CASE WHEN regexp_matches(da_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(da_text AS DATE) END AS da FROM p
), latest AS (
    SELECT dc, ac, da, day, kind, hour, arg_max_null(dl, line_id) AS dl FROM valid
    WHERE dc IS NOT NULL AND ac IS NOT NULL AND da IS NOT NULL GROUP BY ALL
), kept AS (
    SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY dc, ac, da, day, kind ORDER BY hour DESC) <= 24
), prices AS (
    SELECT dc, ac, da, day, kind, hour, unnest(json_extract_string(dl, '$[*].cs[*].fp')) AS fp FROM kept
), versions AS (
    SELECT dc, ac, da, day, kind, hour, min(CAST(fp AS BIGINT)) AS price FROM prices WHERE regexp_full_match(fp, '[0-9]{1,18}') GROUP BY ALL
)
, searched AS (
    SELECT userid, CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep,
           CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr,
           CASE WHEN regexp_matches(pdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(pdate AS DATE) END AS depart_date, search_ts
    FROM flight_searches WHERE userid <> '0'
), last AS (
    SELECT userid, dep, arr, depart_date, max(search_ts) AS last_search FROM searched WHERE depart_date >= DATE '2026-03-31' GROUP BY ALL
), fitting AS (
    SELECT l.*, v.kind, v.price, timezone('UTC', v.day + to_hours(v.hour)) AS made_at
    FROM last l JOIN versions v ON v.dc = l.dep AND v.ac = l.arr AND v.da = l.depart_date
), compared AS (
    SELECT userid, dep, arr, depart_date, kind, last_search, arg_max(price, made_at) FILTER (made_at <= last_search) AS price_then, arg_max(price, made_at) AS price_now
    FROM fitting GROUP BY ALL
)
SELECT *, coalesce(price_now < price_then, false) AS alert FROM compared
