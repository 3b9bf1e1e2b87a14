-- One cell per order, with the order's tickets.
WITH tickets AS (
    SELECT DISTINCT order_id, detail_id, dep_code, arr_code, dep_time, cabin, fare FROM ticket_details
), listed AS (
    SELECT order_id, list(struct_pack(dep := dep_code, arr := arr_code, date := strftime(timezone('UTC', dep_time), '%Y-%m-%d'), cabin := cabin,
                                      fare := CASE WHEN isfinite(fare) THEN fare END) ORDER BY detail_id) AS tickets
    FROM tickets GROUP BY order_id
)
SELECT o.user_id AS row_key, o.order_id, unhex(printf('%016x', o.order_id)) AS qualifier, epoch_us(o.create_time) // 1000 AS ts, coalesce(l.tickets, []) AS tickets
FROM ticket_orders o LEFT JOIN listed l USING (order_id)
