-- The raw search log, every stored row and column unchanged.
SELECT seq, searchid, userid, dep, arr, searchcabincode, pdate, dt, usecache, search_ts FROM flight_searches
