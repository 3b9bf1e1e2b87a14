"""Column expressions: code normalisation, dates, row keys, route text forms and storage byte formats."""
