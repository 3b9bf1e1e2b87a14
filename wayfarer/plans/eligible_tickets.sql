-- Paid tickets since yesterday for flights not yet departed.
WITH tickets AS (
    SELECT d.order_id, d.detail_id, o.user_id AS userid, CASE d.dep_code WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE d.dep_code END AS dep,
           CASE d.arr_code WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE d.arr_code END AS arr, d.dep_time, d.cabin
    FROM ticket_details d JOIN ticket_orders o ON d.order_id = o.order_id
    WHERE o.orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
      AND o.dt >= DATE '2026-03-30' AND d.dt >= DATE '2026-03-30'
      AND CAST(timezone('UTC', d.dep_time) AS DATE) >= DATE '2026-03-31'
)
SELECT * FROM tickets
