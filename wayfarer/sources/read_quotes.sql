-- Every quote line with its route, departure day, flight list and the reason it is rejected, if any.
WITH q AS (
    SELECT line_id, day, hour, kind,
           CASE WHEN json_valid(line) THEN line END AS js
    FROM fare_quote_lines
), cut AS (
    -- A cut-off object still yields the string fields written before the cut.
    SELECT line_id,
           CASE WHEN NOT json_valid(line) AND starts_with(ltrim(line), '{') THEN
                nullif(regexp_extract(line, '"dc":\s*"([^"\\]*)"', 1), '') END AS dc,
           CASE WHEN NOT json_valid(line) AND starts_with(ltrim(line), '{') THEN
                nullif(regexp_extract(line, '"ac":\s*"([^"\\]*)"', 1), '') END AS ac,
           CASE WHEN NOT json_valid(line) AND starts_with(ltrim(line), '{') THEN
                nullif(regexp_extract(line, '"da":\s*"([^"\\]*)"', 1), '') END AS da
    FROM fare_quote_lines
), o AS (
    SELECT line_id, day, hour, kind,
           CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj
    FROM q
), p AS (
    SELECT o.line_id, o.day, o.hour, o.kind, obj IS NOT NULL AS is_obj,
           CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.dc') ELSE cut.dc END AS dc,
           CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.ac') ELSE cut.ac END AS ac,
           CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.da') ELSE cut.da END AS da_text,
           json_extract(obj, '$.dl') AS dl
    FROM o JOIN cut ON cut.line_id = o.line_id
)
SELECT line_id, day, hour, kind, dc, ac,
       CASE WHEN regexp_matches(da_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(da_text AS DATE) END AS da,
       CAST(dl AS VARCHAR) AS dl,
       CASE WHEN NOT is_obj THEN 'json'
            WHEN dc IS NULL OR ac IS NULL OR da_text IS NULL THEN 'missing'
            WHEN NOT regexp_matches(da_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR TRY_CAST(da_text AS DATE) IS NULL THEN 'date'
       END AS error
FROM p
