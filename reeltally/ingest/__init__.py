"""Jobs that ingest raw exports into stored tables and keep those tables up to date."""
