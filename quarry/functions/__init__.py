"""Column expressions: text, JSON paths and vector arithmetic."""
