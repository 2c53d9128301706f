"""End-to-end jobs over the landed tables, and one function per named query."""
