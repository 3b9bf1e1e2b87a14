-- Searches per route and hour of day over fifteen log days.
SELECT CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep,
       CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr,
       hour(timezone('UTC', search_ts)) AS hour, count(*) AS searches
FROM flight_searches WHERE dt BETWEEN DATE '2026-03-16' AND DATE '2026-03-30' GROUP BY ALL
