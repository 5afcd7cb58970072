"""Column expressions: field validation, UTC timestamp arithmetic, speed bands and ordered string aggregation."""
