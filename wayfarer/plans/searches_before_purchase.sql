-- Every sold ticket with the searches its buyer had made for its route by then.
WITH tickets AS (
    SELECT DISTINCT d.detail_id, o.user_id AS userid, o.create_time AS bought_at,
           CASE d.dep_code WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE d.dep_code END AS dep,
           CASE d.arr_code WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE d.arr_code END AS arr
    FROM ticket_details d JOIN ticket_orders o USING (order_id)
    WHERE o.orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
), searches AS (
    SELECT DISTINCT seq, userid, search_ts,
           CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep,
           CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr
    FROM flight_searches
)
SELECT t.detail_id, t.userid, t.dep, t.arr, t.bought_at, count(s.seq) AS searches, max(s.search_ts) AS last_search,
       CAST(CAST(timezone('UTC', t.bought_at) AS DATE) - CAST(timezone('UTC', max(s.search_ts)) AS DATE) AS INTEGER) AS days_before
FROM tickets t LEFT JOIN searches s ON s.userid = t.userid AND s.dep = t.dep AND s.arr = t.arr AND s.search_ts <= t.bought_at
GROUP BY t.detail_id, t.userid, t.dep, t.arr, t.bought_at
