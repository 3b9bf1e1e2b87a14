"""Flight-search analytics and versioned cell tables as Spark DataFrame jobs."""
