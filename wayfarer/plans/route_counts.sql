-- Today's search count, upper-median day and latest cabin per user and route.
WITH today AS (
    SELECT seq, userid, CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE dep END AS dep, CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG' ELSE arr END AS arr,
           CASE WHEN regexp_matches(pdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(pdate AS DATE) END AS pdate, searchcabincode AS cabin
    FROM flight_searches WHERE dt = DATE '2026-03-31'
), counts AS (
    SELECT userid, dep, arr,
           list_sort(list(pdate) FILTER (WHERE pdate IS NOT NULL))[count(pdate) // 2 + 1] AS depdate,
           arg_max_null(cabin, seq) AS cabin, CAST(count(*) AS DOUBLE) AS rate
    FROM today GROUP BY userid, dep, arr
)
SELECT userid, dep, arr, depdate, cabin, rate FROM counts
