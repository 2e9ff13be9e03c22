"""Column expressions: text, numbers, timestamps, geometry, units and keys."""
