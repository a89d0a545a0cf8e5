"""Jobs built from the operators: ingest, detection over history, storage and reports."""
