"""Readers: raw tables, the site-to-metro mapping and fetched feed files."""
