"""Data sources: input tables, web services, response bodies and landed files."""
