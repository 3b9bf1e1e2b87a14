-- Per cell, the newest version with ts in [2026-03-28, 2026-03-29) in epoch ms.
SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
FROM profile_cells WHERE ts >= 1774656000000 AND ts < 1774742400000
GROUP BY row_key, family, qualifier
