"""End-to-end jobs over the landed tables, and one runner per named query."""
