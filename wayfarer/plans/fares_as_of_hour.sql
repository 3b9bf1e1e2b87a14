-- Per fare cell, its newest version at or before hour 12.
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
), cells AS (
    SELECT substr(md5(dc || ac), 1, 3) || dc || ac || strftime(da, '%m%d') || lpad(CAST(da - day AS VARCHAR), CAST(greatest(3, length(CAST(da - day AS VARCHAR))) AS INTEGER), '0') AS row_key, kind, hour, dc, ac, da AS depart_date, CAST(da - day AS INTEGER) AS lead_days,
           CAST(year(da) AS INTEGER) AS depart_year, CAST(dl AS VARCHAR) AS payload, day, line_id
    FROM valid
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, kind, hour ORDER BY day DESC, line_id DESC) AS rn FROM cells
    ) WHERE rn = 1
), loaded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, kind ORDER BY hour DESC) AS vn FROM latest
    ) WHERE vn <= 24
)
SELECT row_key, kind, hour, dc, ac, depart_date, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, kind ORDER BY hour DESC) AS k FROM loaded WHERE hour <= 12
) WHERE k = 1
