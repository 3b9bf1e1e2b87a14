-- Per route, kind and lead time: cells, lowest price and the upper median of the cells' cheapest prices.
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
), flights AS (
    SELECT row_key, kind, hour, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i, payload FROM loaded
    WHERE (row_key, kind, hour) IN (SELECT row_key, kind, max(hour) FROM loaded GROUP BY row_key, kind)
), recs AS (
    SELECT row_key, kind, hour, CAST(i + 1 AS INTEGER) AS flight_pos, json_extract(payload, '$[' || i || ']') AS rec
    FROM flights
), objs AS (
    SELECT * FROM recs WHERE json_type(rec) = 'OBJECT'
), prices AS (
    SELECT row_key, kind, hour, flight_pos, rec,
           unnest(range(CAST(coalesce(json_array_length(json_extract(rec, '$.cs')), 0) AS BIGINT))) AS j
    FROM objs
), cabin AS (
    SELECT *, json_extract(rec, '$.cs[' || j || ']') AS p FROM prices
)
, quoted AS (
    SELECT c.row_key, c.kind, CASE WHEN regexp_matches(c.p->>'fp', '^[0-9]+$') THEN TRY_CAST(c.p->>'fp' AS BIGINT) END AS price
    FROM cabin c WHERE json_type(c.p) = 'OBJECT'
), cheapest AS (
    SELECT q.row_key, q.kind, l.dc, l.ac, l.lead_days, min(q.price) AS cheapest
    FROM quoted q JOIN (SELECT DISTINCT row_key, kind, dc, ac, lead_days FROM loaded) l
        ON l.row_key = q.row_key AND l.kind = q.kind
    WHERE q.price IS NOT NULL
    GROUP BY q.row_key, q.kind, l.dc, l.ac, l.lead_days
)
SELECT dc, ac, kind, lead_days, count(*) AS cells, min(cheapest) AS min_price,
       list_sort(list(cheapest))[count(*) // 2 + 1] AS typical_price
FROM cheapest GROUP BY dc, ac, kind, lead_days
