"""starloom: Spark jobs for a sales warehouse, table analysis and text search."""
