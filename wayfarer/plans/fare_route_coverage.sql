-- Listed routes with their valid quote line count and last quoted day and hour.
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
), routes AS (
    SELECT DISTINCT
           CASE scode WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE scode END AS scode,
           CASE ecode WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE ecode END AS ecode
    FROM air_routes
), agg AS (
    SELECT dc, ac, count(*) AS lines, arg_max(day, (day - DATE '2000-01-01') * 100 + hour) AS last_day, arg_max(hour, (day - DATE '2000-01-01') * 100 + hour) AS last_hour
    FROM valid GROUP BY dc, ac
)
SELECT r.scode, r.ecode, coalesce(a.lines, 0) AS lines, a.last_day, a.last_hour
FROM routes r LEFT JOIN agg a ON a.dc = r.scode AND a.ac = r.ecode
