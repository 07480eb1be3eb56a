"""Column expressions: cell parsing, header names, calendar parts and arithmetic."""
