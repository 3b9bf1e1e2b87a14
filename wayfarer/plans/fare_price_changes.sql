-- Hours at which the cheapest price of a fare cell changed.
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
, changes AS (
    SELECT *, lag(hour) OVER w AS prev_hour, lag(price) OVER w AS prev_price FROM versions WINDOW w AS (PARTITION BY dc, ac, da, day, kind ORDER BY hour)
)
SELECT dc, ac, da AS depart_date, CAST(da - day AS INTEGER) AS lead_days, kind, hour, price, prev_hour, prev_price, price - prev_price AS change
FROM changes WHERE price <> prev_price
