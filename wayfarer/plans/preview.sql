-- The two profile input rows with the smallest seq.
SELECT seq, userid, dep, arr, searchcabincode AS cabin, pd AS pdate, dt
FROM (
    SELECT *, CASE WHEN regexp_matches(pdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(pdate AS DATE) END AS pd
    FROM flight_searches
    WHERE dt BETWEEN DATE '2026-03-16' AND DATE '2026-03-30'
      AND (searchid = 'NULL' OR usecache = 1) AND userid <> '0'
)
WHERE pd >= DATE '2026-03-31'
ORDER BY seq LIMIT 2
