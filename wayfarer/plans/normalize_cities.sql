-- Every search with city-group codes replaced by their main airport.
SELECT seq,
       CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep,
       CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr
FROM flight_searches
