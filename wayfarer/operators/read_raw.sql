-- Every row key with all its cell versions in storage order.
SELECT row_key, CAST(count(*) AS INTEGER) AS n,
       list({'family': family, 'qualifier': qualifier, 'ts': ts, 'value': value} ORDER BY family, qualifier, ts DESC) AS cells
FROM profile_cells GROUP BY row_key
