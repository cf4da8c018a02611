"""Ingest of landed files and tables: bulk tables, examination records, office actions, search hits."""
