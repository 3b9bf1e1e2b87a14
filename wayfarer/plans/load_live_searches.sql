-- Every search, copies once, as cells keyed by user, day and request number.
WITH searches AS (
    SELECT DISTINCT ON (seq) * FROM flight_searches
), fields AS (
    SELECT userid || '_' || strftime(dt, '%m%d') || '_' || seq AS row_key, 'basic' AS family,
           unnest(['userid', 'dep', 'arr', 'date', 'searchCabinCode']) AS qualifier,
           epoch_us(search_ts) // 1000 AS ts, unnest([userid, dep, arr, pdate, searchcabincode]) AS value
    FROM searches
)
SELECT * FROM fields WHERE value IS NOT NULL
