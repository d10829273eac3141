"""Jobs that ingest landing files and extract their text."""
