"""Table readers with declared schemas and fare-quote line parsing."""
