-- Sold tickets that leave in the first week of April 2026; keys are the departure time and the ticket, each moved up by 2^63.
WITH tickets AS (
    SELECT DISTINCT detail_id, order_id, dep_time, cabin,
           CASE dep_code WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep_code END AS dep,
           CASE arr_code WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr_code END AS arr
    FROM ticket_details
)
SELECT unhex(printf('%016x%016x', 9223372036854775808::UBIGINT + epoch_us(t.dep_time)::UBIGINT, 9223372036854775808::UBIGINT + t.detail_id::UBIGINT)) AS row_key,
       t.dep_time, t.detail_id, o.user_id AS userid, t.dep, t.arr, t.cabin
FROM tickets t JOIN ticket_orders o USING (order_id)
WHERE o.orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
  AND t.dep_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND t.dep_time < TIMESTAMPTZ '2026-04-08 00:00:00+00'
