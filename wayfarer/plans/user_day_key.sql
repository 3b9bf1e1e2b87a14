-- Row key user_MMdd of each of today's searches.
SELECT seq, userid || '_' || strftime(dt, '%m%d') AS row_key FROM flight_searches WHERE dt = DATE '2026-03-31'
