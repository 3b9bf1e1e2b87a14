-- Today's searches of every user, codes normalised.
WITH today AS (
    SELECT seq, userid, CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep, CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr,
           CASE WHEN regexp_matches(pdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(pdate AS DATE) END AS pdate, searchcabincode AS cabin
    FROM flight_searches WHERE dt = DATE '2026-03-31'
)
SELECT seq, userid, dep, arr, pdate, cabin FROM today
