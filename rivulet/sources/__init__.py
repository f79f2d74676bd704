"""Loading raw tables, decoding messages and change feeds, and connectors."""
