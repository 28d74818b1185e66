"""Column expressions for timestamps, numbers, holidays, geometry, projections and statistics."""
